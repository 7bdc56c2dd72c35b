"""Table maintenance: small-file compaction and version retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.lake import create_temp_lake
from quotelake.sources.inputs import read_quotes, read_staged_quotes
from quotelake.sources.tables import TableChange, Table


def compact(table: Table) -> list[str]:
    """Compact each date partition written by multiple loads into as few files as needed.

    The data is unchanged, and concurrent appends do not block it. Returns the compacted days.
    """
    days = table.version().scattered_days()
    if days:
        table.change(
            lambda base: TableChange(table.read(days, base), replaces=days),
            depends_on=(),
        )
    return days


def find_expired_folders(table: Table, keep_versions: int) -> list[str]:
    """Return the folders referenced only by versions older than the latest `keep_versions`.

    Nothing is deleted. Once these folders are deleted, those versions cannot be read or restored.
    """
    if keep_versions < 1:
        raise ValueError("the current version has to be kept")

    def get_folders(versions: range) -> set[str]:
        return {
            folder
            for version in versions
            for folder in table.folders(table.version(version))
        }

    versions = range(1, table.version().number + 1)
    return sorted(
        get_folders(versions[:-keep_versions]) - get_folders(versions[-keep_versions:])
    )


def silver_compact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged quotes, compact the history table and return daily control totals."""
    history = create_temp_lake(spark, read_quotes(spark, data_dir)).history
    history.append(read_staged_quotes(spark, data_dir))
    is_compacted = F.col("ingestion_date").cast("string").isin(compact(history))
    return (
        history.read()
        .groupBy(ingestion_date())
        .agg(
            F.count("*").alias("row_count"), F.sum("total_volume").alias("total_volume")
        )
        .withColumn("compacted", is_compacted)
    )
