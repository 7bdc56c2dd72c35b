"""Read a time range from the history table with partition pruning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import to_naive_utc, timestamp_literal
from quotelake.lake import create_temp_lake
from quotelake.sources.inputs import read_quotes
from quotelake.sources.tables import Table


def read_time_range(history: Table, start: datetime, end: datetime) -> DataFrame:
    """Read the quotes from `start` (inclusive) to `end` (exclusive).

    Spark cannot infer a partition filter from the timestamp filter, so partitions are pruned here.
    """
    first_day = to_naive_utc(start).date().isoformat()
    last_day = (to_naive_utc(end) - timedelta(microseconds=1)).date().isoformat()
    days = [day for day in history.days() if first_day <= day <= last_day]
    ts = F.col("ingestion_ts")
    return history.read(days).filter(
        (ts >= timestamp_literal(start)) & (ts < timestamp_literal(end))
    )


def silver_time_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 2, 27, 18),
    end: datetime = datetime(2026, 3, 9, 6),
) -> DataFrame:
    """Write the history partitioned by date and read a time range from it."""
    return read_time_range(
        create_temp_lake(spark, read_quotes(spark, data_dir)).history, start, end
    )
