"""Storage layout for the layers of a lake."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import QUOTE
from quotelake.sources.files import Folder
from quotelake.sources.raw import RawStore
from quotelake.sources.scratch import create_scratch_folder
from quotelake.sources.staging import StagingArea
from quotelake.sources.tables import Table
from quotelake.sources.versions import TableSpec, VersionLog

DEFAULT_TARGET = "dev"

HISTORY_TABLE = TableSpec(
    "silver.coins_markets", QUOTE, day_of="ingestion_ts", appendable=True
)


class Lake:
    """The raw files, tables, run records and streaming checkpoints under one root folder.

    All state lives in the root folder. Catalog entries only point to it and can be re-registered
    in a session with an empty catalog. A catalog supports one lake at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder.at(spark, root)
        self.bronze = RawStore(spark, self.root / "bronze" / "coins_markets")
        self.staging = self.new_staging()
        self.history = self.table(HISTORY_TABLE)

    def table(self, spec: TableSpec, target: str = DEFAULT_TARGET) -> Table:
        """Open a table. A table that has never been written to is empty."""
        name = resolve_catalog_name(spec.name, target)
        return Table(self.spark, self.root / "tables" / name, replace(spec, name=name))

    def new_staging(self) -> StagingArea:
        """Create an isolated staging area that concurrent runs cannot overwrite."""
        return StagingArea(self.spark, self.root / "staging")

    def tables(self) -> list[Table]:
        """Return all tables with at least one committed version."""
        tables_dir = self.root / "tables"
        latest_versions = (
            VersionLog(tables_dir / name).latest() for name in tables_dir.names()
        )
        return [self.table(version.spec) for version in latest_versions if version]


def resolve_catalog_name(name: str, target: str) -> str:
    """Replace `{target}` in a catalog name with an environment such as dev or prod."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", target):
        raise ValueError(f"a target is a lower-case identifier, not {target!r}")
    return name.format(target=target)


def create_temp_lake(spark: SparkSession, history: DataFrame | None = None) -> Lake:
    """Create a lake scoped to the Spark application, optionally seeded with `history`."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    if history is not None:
        lake.history.bulk_load(history)
    return lake
