"""Transaction log that records which Parquet folders make up each version of a table."""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from urllib.parse import quote

from quotelake.schemas import Columns
from quotelake.sources.files import Folder

# Day partitions are keyed by ISO date. Unpartitioned tables store all rows under this key.
NO_DAY = ""

# Maps each day partition to the IDs of the writes that hold its rows.
Writes = Mapping[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """A table's catalog name, schema and partitioning.

    If `day_of` is set, rows are partitioned by that column's date, exposed in the catalog as
    `day_column`. If the schema declares `day_column` with another type, its values are used instead
    of dates. An `appendable` table may have multiple writes per partition.

    A table spanning multiple folders is registered as a view, which a commit updates atomically. A
    `plain` table is registered as a partitioned table and updated one partition at a time.
    """

    name: str
    columns: Columns
    day_of: str | None = None
    day_column: str = "ingestion_date"
    appendable: bool = False
    plain: bool = False

    def day_type(self) -> str:
        """Return the data type of `day_column`."""
        return self.columns.get(self.day_column, "date")


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after a commit. Version 0 is the table before its first commit.

    For a derived table, `built_from` is the source version it reflects. `undone` lists the
    inclusive ranges of version numbers that were rolled back by a restore.
    """

    number: int
    spec: TableSpec
    writes: Writes = field(default_factory=dict)
    load: str | None = None
    built_from: int | None = None
    undone: list[list[int]] = field(default_factory=list)

    def includes(self, other: "Version") -> bool:
        """Return True unless `other` has been rolled back as of this version."""
        return not any(first <= other.number <= last for first, last in self.undone)

    def writes_on(self, days: Collection[str] | None) -> Writes:
        """Return the writes for the given partitions (all if None)."""
        if days is None:
            return self.writes
        return {day: self.writes[day] for day in days if day in self.writes}

    def scattered_days(self, days: Collection[str] | None = None) -> list[str]:
        """List the partitions in `days` (all if None) that are fragmented across several writes."""
        return sorted(day for day, ids in self.writes_on(days).items() if len(ids) > 1)

    def days_unlike(self, other: "Version") -> list[str]:
        """List the partitions whose files differ from `other`. The rest hold identical rows."""
        days = {*self.writes, *other.writes}
        return sorted(
            day for day in days if self.writes.get(day) != other.writes.get(day)
        )


class VersionLog:
    """A log with one small JSON file per version. Creating the next file commits a write."""

    def __init__(self, table_folder: Folder):
        self._versions = table_folder / "versions"
        self._loads = table_folder / "loads"
        self._last_seen = 0
        # Cache records: they are immutable, and a commit reads the same few repeatedly.
        self._read = lru_cache(maxsize=8)(self._read_record)

    def latest(self) -> Version | None:
        """Return the current version, or None before the first commit.

        Version numbers are contiguous, so an exponential search avoids a full directory listing.
        """
        number, step = self._last_seen, 1
        while step:
            if (self._versions / f"{number + step}.json").exists():
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._last_seen = number
        return self.get(number)

    def get(self, number: int) -> Version | None:
        """Return the version with the given number, or None if it does not exist."""
        return (
            self._read(number) if (self._versions / f"{number}.json").exists() else None
        )

    def commits_of(self, load: str | None) -> list[Version]:
        """Return the versions committed with the given load ID."""
        if load is None:
            return []
        attempts = (self.get(int(number)) for number in self._attempts(load).names())
        return [version for version in attempts if version and version.load == load]

    def claim(self, version: Version) -> bool:
        """Try to commit a version. Return False if another writer already took its number."""
        if version.load is not None:
            # Index the attempt first so crash recovery finds the load without scanning the log.
            self._attempts(version.load).create_text(str(version.number), "")
        return self._versions.create_text(
            f"{version.number}.json", json.dumps(asdict(version))
        )

    def _read_record(self, number: int) -> Version:
        record = json.loads(self._versions.read_text(f"{number}.json"))
        return Version(**{**record, "spec": TableSpec(**record["spec"])})

    def _attempts(self, load: str) -> Folder:
        return self._loads / f"load={quote(load, safe='')}"
