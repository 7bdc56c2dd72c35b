"""Versioned Parquet tables with a write-then-commit protocol.

Overwriting partitions in place can leave a table partially written, and concurrent writers can lose
updates. Instead, Spark writes each change to a new folder, `data/write_id=<id>/<day>`, and a single
version record then lists the active folders. Data files are never modified or deleted.
"""

import logging
import threading
import zlib
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import Columns, to_ddl
from quotelake.sources import catalog
from quotelake.sources.files import Folder
from quotelake.sources.layout import is_clustered_by
from quotelake.sources.scratch import is_scratch
from quotelake.sources.versions import NO_DAY, TableSpec, Version, VersionLog, Writes

logger = logging.getLogger(__name__)

COMMIT_ATTEMPTS = 20

_registration_lock = threading.Lock()


@dataclass(frozen=True)
class TableChange:
    """Rows to write and the day partitions they replace.

    The rows are shuffled by day on write unless `grouped_by_day` is set.
    """

    rows: DataFrame
    replaces: Collection[str] = ()
    built_from: int | None = None
    grouped_by_day: bool = False


@dataclass(frozen=True)
class PendingCommit:
    """A change whose files are written but not visible to readers until it is committed."""

    plan: Callable[[Version], TableChange]
    depends_on: Collection[str] | None
    base: Version
    change: TableChange
    written: Writes

    def is_outdated_by(self, head: Version) -> bool:
        """Return whether partitions this commit depends on changed or files it replaces are gone."""
        replaced = self.base.writes_on(self.change.replaces)
        if any(
            set(ids) - set(head.writes.get(day, ())) for day, ids in replaced.items()
        ):
            return True
        return head.writes_on(self.depends_on) != self.base.writes_on(self.depends_on)

    def applied_to(self, head: Version) -> Version:
        """Return `head` with the replaced writes removed and the new writes added."""
        replaced = self.base.writes_on(self.change.replaces)
        writes = {}
        for day in sorted({*head.writes, *self.written}):
            retained = [
                id_
                for id_ in head.writes.get(day, ())
                if id_ not in replaced.get(day, ())
            ]
            if retained and day in self.written and not head.spec.appendable:
                raise ValueError(
                    f"{head.spec.name} takes no appends to its stored rows"
                )
            if retained or day in self.written:
                writes[day] = retained + self.written.get(day, [])
        return replace(head, writes=writes, built_from=self.change.built_from)


class CommitConflictError(Exception):
    """Every commit attempt conflicted with a concurrent writer, so the change was not applied."""


class Table:
    """A Parquet table with atomic commits and numbered versions.

    Methods that accept a load ID (`load`) are idempotent: each load is applied at most once, even
    if a job retries the call. A load rolled back by `restore` can be applied again.
    """

    def __init__(self, spark: SparkSession, folder: Folder, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self._data = folder / "data"
        self._log = VersionLog(folder)

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the current version by default."""
        version = self._log.latest() if number is None else self._log.get(number)
        if version is None and number:
            raise LookupError(f"{self.spec.name} has no version {number}")
        return version or Version(0, self.spec)

    def version_of(self, load: str | None) -> Version | None:
        """Return the version that committed a load, or None if uncommitted or rolled back."""
        commits = self._log.commits_of(load)
        return next(
            (commit for commit in commits if self.version().includes(commit)), None
        )

    def times_undone(self, load: str) -> int:
        """Count how many times a load was committed and then rolled back by a restore."""
        return sum(
            not self.version().includes(commit) for commit in self._log.commits_of(load)
        )

    def days(self) -> list[str]:
        """List the day partitions that contain rows."""
        return sorted(self.version().writes)

    def days_of(self, df: DataFrame) -> list[str]:
        """Collect the day partitions `df` would be written to. The date range bounds the result."""
        return sorted(
            str(day) for (day,) in df.select(self._day()).distinct().collect()
        )

    def read(
        self, days: Collection[str] | None = None, at: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later commits do not affect the result."""
        version = at or self.version()
        columns = version.spec.columns
        folders = self._folders(version.writes_on(days)).values()
        if not folders:
            return empty_dataframe(self.spark, columns)
        reader = self.spark.read.schema(to_ddl({**columns, "write_id": "string"}))
        return (
            reader.option("basePath", self._data.url).parquet(*folders).select(*columns)
        )

    def append(self, df: DataFrame, load: str | None = None) -> Version:
        """Append rows without reading or rewriting existing data."""
        return self.change(lambda base: TableChange(df), (), load)

    def bulk_load(self, df: DataFrame, load: str | None = None) -> Version:
        """Append rows read directly from files, skipping the shuffle if roughly in time order."""
        change = TableChange(df, grouped_by_day=is_clustered_by(df, self._day()))
        return self.change(lambda base: change, (), load)

    def replace(self, df: DataFrame, built_from: int | None = None) -> Version:
        """Overwrite the entire table."""
        return self.change(lambda base: TableChange(df, base.writes, built_from), None)

    def rewrite(
        self,
        days: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        load: str | None = None,
        built_from: int | None = None,
    ) -> Version:
        """Overwrite the given partitions (all if None) with `transform` applied to their rows."""

        def plan(base: Version) -> TableChange:
            return TableChange(
                transform(self.read(days, base)), base.writes_on(days), built_from
            )

        return self.change(plan, days, load)

    def change(
        self,
        plan: Callable[[Version], TableChange],
        depends_on: Collection[str] | None,
        load: str | None = None,
    ) -> Version:
        """Prepare and commit a change in a single call."""
        committed = self.version_of(load)
        if committed:
            self.declare()
            return committed
        return self.commit(self.prepare(plan, depends_on), load)

    def prepare(
        self,
        plan: Callable[[Version], TableChange],
        depends_on: Collection[str] | None,
        base: Version | None = None,
    ) -> PendingCommit:
        """Write the data files for the change that `plan` computes from a base version.

        `depends_on` lists the partitions (all if None) in which a concurrent commit is a conflict.
        """
        base = base or self.version()
        change = plan(base)
        return PendingCommit(
            plan, depends_on, base, change, self._write(change, base.spec.columns)
        )

    def commit(self, pending: PendingCommit, load: str | None = None) -> Version:
        """Publish a pending commit, preparing it again if it conflicts with a concurrent write."""

        def build_version(head: Version) -> Version:
            nonlocal pending
            if pending.is_outdated_by(head):
                logger.info(
                    "redoing a change on version %d of %s", head.number, self.spec.name
                )
                pending = self.prepare(pending.plan, pending.depends_on, head)
            return pending.applied_to(head)

        return self._publish(build_version, load)

    def restore(self, number: int) -> Version:
        """Roll back to an earlier version by committing it as a new one. No data is copied."""
        target = self.version(number)
        return self._publish(
            lambda head: replace(
                target, undone=[*target.undone, [number + 1, head.number]]
            )
        )

    def add_columns(self, columns: Columns) -> Version:
        """Add nullable columns. Existing files are not rewritten and return null for them."""

        def build_version(head: Version) -> Version:
            merged_schema = {**head.spec.columns, **columns}
            if any(
                merged_schema[name] != old_type
                for name, old_type in head.spec.columns.items()
            ):
                raise ValueError(
                    f"cannot change the type of a column of {self.spec.name}"
                )
            return replace(head, spec=replace(head.spec, columns=merged_schema))

        return self._publish(build_version)

    def declare(self) -> Version:
        """Register the current version in the catalog and return it."""
        registered_number = None
        with _registration_lock:
            while (version := self.version()).number != registered_number:
                self._declare(version)
                registered_number = version.number
        return version

    def folders(self, version: Version) -> set[str]:
        """Return the data folders of a version."""
        return set(self._folders(version.writes).values())

    def _declare(self, version: Version) -> None:
        spec = self.spec
        persistent = not is_scratch(self.folder.url)
        day_schema = {spec.day_column: spec.day_type()} if spec.day_of else {}
        columns = {**version.spec.columns, **day_schema}
        folders = self._folders(version.writes)
        if not (day_schema or spec.appendable):
            [location] = folders.values() or [f"{self._data.url}/empty"]
            catalog.register_external_table(
                self.spark, spec.name, columns, location, persistent
            )
        elif spec.plain:
            self._enter_partitions(spec.name, version, day_schema, persistent)
        else:
            # The backing table holds the folders of all versions; the view selects the active ones.
            backing_table = (
                f"{spec.name}_writes_{zlib.crc32(to_ddl(columns).encode()):08x}"
            )
            partition_cols = {**day_schema, "write_id": "string"}
            self._enter_partitions(backing_table, version, partition_cols, persistent)
            active_keys = catalog.quote_text(",".join(map("/".join, folders)))
            key_expr = f"concat_ws('/', {', '.join(f'string({name})' for name in partition_cols)})"
            query = (
                f"SELECT {', '.join(map(catalog.quote_name, columns))}"
                f" FROM {catalog.quote_name(backing_table)}"
                f" WHERE array_contains(split({active_keys}, ','), {key_expr})"
            )
            catalog.replace_view(self.spark, spec.name, query, persistent)

    def _enter_partitions(
        self, name: str, version: Version, partition_cols: Columns, persistent: bool
    ) -> None:
        def get_partitions(number: int) -> catalog.Partitions:
            snapshot = version if number == version.number else self._log.get(number)
            folders = self._folders(snapshot.writes if snapshot else {})
            return {
                values[: len(partition_cols)]: folder
                for values, folder in folders.items()
            }

        catalog.sync_partitions(
            self.spark,
            name,
            {**version.spec.columns, **partition_cols},
            self._data.url,
            [*partition_cols],
            version.number,
            get_partitions,
            persistent,
            keep_old=not self.spec.plain,
        )

    def _publish(
        self, build_version: Callable[[Version], Version], load: str | None = None
    ) -> Version:
        for _ in range(COMMIT_ATTEMPTS):
            head = self.version()
            if version := self.version_of(load):
                break
            version = replace(build_version(head), number=head.number + 1, load=load)
            if self._log.claim(version):
                logger.info(
                    "committed version %d of %s", version.number, self.spec.name
                )
                break
        else:
            raise CommitConflictError(self.spec.name)
        self.declare()
        return version

    def _write(self, change: TableChange, columns: Columns) -> Writes:
        df, write_id = change.rows, uuid4().hex
        folder = self._data / f"write_id={write_id}"
        # Only columns added after the table was defined may be omitted.
        names = [
            name for name in columns if name in self.spec.columns or name in df.columns
        ]
        df = df.select(*(F.col(name).cast(columns[name]) for name in names))
        if not self.spec.day_of:
            # Avoid small files: appends are often a few rows spread over many tasks.
            (df.hint("rebalance") if self.spec.appendable else df).write.parquet(
                folder.url
            )
            return {NO_DAY: [write_id]}
        day_col = self.spec.day_column
        df = df.withColumn(day_col, self._day())
        if not change.grouped_by_day:
            # Rebalancing coalesces a small day into one file and splits a large one across tasks.
            df = df.hint("rebalance", day_col)
        df.write.partitionBy(day_col).parquet(folder.url)
        return {
            name.partition("=")[2]: [write_id]
            for name in folder.names(prefix=f"{day_col}=")
        }

    def _day(self) -> Column:
        error_message = (
            f"{self.spec.name} cannot store a row without {self.spec.day_of}"
        )
        day = F.col(self.spec.day_of).cast(self.spec.day_type())
        return F.coalesce(day, F.raise_error(error_message))

    def _folders(self, writes: Writes) -> catalog.Partitions:
        """Return the folders of the given writes, keyed by day (if partitioned) and write ID."""
        folders = {}
        for day, write_ids in writes.items():
            for write_id in write_ids:
                folder = f"{self._data.url}/write_id={write_id}"
                if day == NO_DAY:
                    folders[(write_id,)] = folder
                else:
                    folders[day, write_id] = f"{folder}/{self.spec.day_column}={day}"
        return folders


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can prune from joins."""
    nulls = (
        F.lit(None).cast(data_type).alias(name) for name, data_type in columns.items()
    )
    return spark.range(0).select(*nulls).filter(F.lit(False))
