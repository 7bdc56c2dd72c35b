"""Staging table that holds the typed quotes of one load before they are merged."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import QUOTE, to_ddl
from quotelake.sources.catalog import register_external_table
from quotelake.sources.files import Folder, TemporaryFolder
from quotelake.sources.scratch import is_scratch

STAGING_TABLE = "silver.stg_coins_markets"

# As nanoseconds, smaller epoch values would predate 1974, so they must be in a coarser unit.
_MIN_EPOCH_NANOSECONDS = 10**17


class StagingArea:
    """A per-run Parquet folder that holds only the run's latest load."""

    def __init__(self, spark: SparkSession, parent: Folder):
        self.spark = spark
        self.folder: TemporaryFolder | None = None
        self._parent = parent

    def replace(self, quotes: DataFrame) -> DataFrame:
        """Overwrite the folder, register it as the external staging table and read it back."""
        self.folder = self.folder or self._parent.new_child("load")
        quotes.select(*QUOTE).write.mode("overwrite").parquet(self.folder.url)
        self._expose(self.folder.url)
        return read_staging_folder(self.spark, self.folder.url)

    def replace_from_files(self, locations: Sequence[str]) -> DataFrame:
        """Stage Parquet files from any writer, including pandas with nanosecond timestamps.

        Reading nanosecond timestamps requires a session config, so a separate session is used.
        Timestamps are truncated to microseconds and NaN is converted to null. All files in a
        location must share one schema.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        session.conf.set("spark.sql.session.timeZone", "UTC")
        dfs = (
            _cast_to_quote_schema(session.read.parquet(location))
            for location in locations
        )
        return self.replace(reduce(DataFrame.union, dfs))

    def release(self) -> None:
        """Delete the folder, if one was created, and empty the staging table if it points there."""
        if self.folder is None:
            return
        folder_name = self.folder.url.rpartition("/")[2]
        if any(
            folder_name in file for file in self.spark.table(STAGING_TABLE).inputFiles()
        ):
            self.expose_nothing()
        self.folder.remove()
        self.folder = None

    def expose_nothing(self) -> None:
        """Point the staging table at an empty folder."""
        (self._parent / "empty").create()
        self._expose((self._parent / "empty").url)

    def _expose(self, location: str) -> None:
        register_external_table(
            self.spark, STAGING_TABLE, QUOTE, location, lasting=not is_scratch(location)
        )


def read_staging_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read a run's staged quotes by path, regardless of where the staging table now points."""
    return spark.read.schema(to_ddl(QUOTE)).parquet(location)


def _cast_to_quote_schema(df: DataFrame) -> DataFrame:
    if dict(df.dtypes)["ingestion_ts"] == "bigint":
        is_wrong_unit = F.col("ingestion_ts") < _MIN_EPOCH_NANOSECONDS
        ts = F.when(
            is_wrong_unit,
            F.raise_error("ingestion_ts is not in nanoseconds throughout"),
        )
        ts = ts.otherwise(F.timestamp_micros(F.expr("ingestion_ts div 1000")))
        df = df.withColumn("ingestion_ts", ts)
    typed_df = df.select(
        *(F.col(name).cast(data_type) for name, data_type in QUOTE.items())
    )
    double_cols = (name for name, data_type in QUOTE.items() if data_type == "double")
    return typed_df.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in double_cols}
    )
