"""Sample the history by coin for development, keeping all quotes of each sampled coin."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import DEFAULT_TARGET, Lake, create_temp_lake
from quotelake.schemas import QUOTE
from quotelake.sources.inputs import read_quotes
from quotelake.sources.tables import Table
from quotelake.sources.versions import TableSpec

COIN_SAMPLE = TableSpec("{target}_sandbox.coins_markets", QUOTE, day_of="ingestion_ts")

SAMPLE_ONE_IN = 10


def is_sampled(num_buckets: int = SAMPLE_ONE_IN) -> Column:
    """Return whether a row's coin is sampled. Only the id is hashed, so this is deterministic."""
    return F.col("coin_id").isNotNull() & (
        F.pmod(F.xxhash64("coin_id"), num_buckets) == 0
    )


def write_sample(
    lake: Lake,
    quotes: DataFrame,
    num_buckets: int = SAMPLE_ONE_IN,
    target: str = DEFAULT_TARGET,
) -> Table:
    """Overwrite a target's sample table with all quotes for about 1/`num_buckets` of the coins."""
    table = lake.table(COIN_SAMPLE, target)
    table.replace(quotes.filter(is_sampled(num_buckets)))
    return table


def dev_coin_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dev sample, and count each coin's rows in the history and in the sample."""
    quotes = read_quotes(spark, data_dir)
    sample = write_sample(create_temp_lake(spark), quotes).read()
    history_counts = (
        quotes.dropna(subset="coin_id")
        .groupBy("coin_id")
        .agg(F.count("*").alias("row_count"))
    )
    sample_counts = sample.groupBy("coin_id").agg(F.count("*").alias("sample_rows"))
    with_sample_flag = history_counts.withColumn("sampled", is_sampled())
    return with_sample_flag.join(sample_counts, "coin_id", "left").fillna(
        {"sample_rows": 0}
    )
