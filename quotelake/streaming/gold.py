"""Incrementally update the daily and latest-quote tables from a stream of quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.groups import max_row_per_key
from quotelake.plans.gold.models import DAILY, LATEST
from quotelake.plans.gold.rollup import combine_partials, compute_daily_partials
from quotelake.schemas import COIN_DAY, QUOTE, QUOTE_PRECEDENCE
from quotelake.sources.inputs import read_quotes
from quotelake.sources.versions import TableSpec
from quotelake.streaming.runner import (
    merge_into_partitions,
    replay,
    require_same_stream,
    start,
)

_RUNNING_SUMS = {"row_count": "bigint", "priced_rows": "bigint", "price_sum": "double"}

LIVE_DAILY = TableSpec(
    "live.coins_daily", {**DAILY.columns, **_RUNNING_SUMS}, DAILY.day_of
)

# Partitioned by a hash of the coin ID. The page number is kept to break ties with later arrivals.
LIVE_LATEST = TableSpec(
    "live.coins_latest",
    {**QUOTE, "bucket": "int"},
    day_of="bucket",
    day_column="bucket",
)
LATEST_BUCKETS = 16


def follow_daily(
    lake: Lake, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add each quote to its day's aggregates exactly once, no matter how late it arrives."""

    def combine_daily(partials: DataFrame) -> DataFrame:
        return combine_partials(partials, *COIN_DAY)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        require_same_stream(lake.table(LIVE_DAILY), load_id)
        merge_into_partitions(
            lake.table(LIVE_DAILY),
            compute_daily_partials(batch_df),
            combine_daily,
            load_id,
        )

    return start(lake, "daily", quotes, process_batch, every)


def follow_latest(
    lake: Lake, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each coin's latest quote, rewriting only the affected buckets."""

    def get_latest(df: DataFrame) -> DataFrame:
        return max_row_per_key(df, ["coin_id"], ["ingestion_ts", *QUOTE_PRECEDENCE])

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        bucket = F.pmod(F.hash("coin_id"), LATEST_BUCKETS)
        merge_into_partitions(
            lake.table(LIVE_LATEST),
            get_latest(batch_df).withColumn("bucket", bucket),
            get_latest,
            load_id,
        )

    return start(lake, "latest", quotes.select(*QUOTE), process_batch, every)


def stream_coins_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote history as a stream and return the daily table."""
    lake = create_temp_lake(spark)
    replay(lake, read_quotes(spark, data_dir), follow_daily)
    return lake.table(LIVE_DAILY).read().select(*DAILY.columns, "row_count")


def stream_coins_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote history as a stream and return the latest-quote table."""
    lake = create_temp_lake(spark)
    replay(lake, read_quotes(spark, data_dir), follow_latest)
    return lake.table(LIVE_LATEST).read().select(*LATEST.columns)
