"""Point-in-time coin queries over the history, which retains every snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import seconds_between, timestamp_literal
from quotelake.operators.as_of import join_as_of
from quotelake.plans.gold.models import get_latest_from_history
from quotelake.sources.inputs import read_input, read_quotes


def get_latest_quotes_as_of(quotes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each coin's latest quote at `as_of`, with its age at that time in whole seconds."""
    ingestion_ts = F.col("ingestion_ts")
    as_of_ts = timestamp_literal(as_of)
    age = F.floor(seconds_between(ingestion_ts, as_of_ts)).cast("bigint")
    return get_latest_from_history(quotes.filter(ingestion_ts <= as_of_ts)).withColumn(
        "age_seconds", age
    )


def lookup_prices_as_of(lookups: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each lookup to its coin's last known price at `as_of_ts`, however old, or to nulls."""
    priced_quotes = quotes.filter(F.col("current_price").isNotNull())
    order_columns = ["ingestion_ts", "page_number", "current_price"]
    return join_as_of(
        lookups, priced_quotes, ["coin_id"], "as_of_ts", order_columns
    ).select(
        *lookups.columns,
        F.col("fact.ingestion_ts").alias("quote_ts"),
        F.col("fact.current_price").alias("price"),
    )


def coins_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 3, 1, 12)
) -> DataFrame:
    """Return each coin's latest quote as of the given time."""
    return get_latest_quotes_as_of(read_quotes(spark, data_dir), as_of)


def quote_as_of_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all as-of price lookups against the full history."""
    lookups = read_input(spark, data_dir, "quote_lookups")
    return lookup_prices_as_of(lookups, read_quotes(spark, data_dir))
