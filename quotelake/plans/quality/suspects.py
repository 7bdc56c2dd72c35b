"""Detect likely source errors: stale prices and single-quote price spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import SECONDS_PER_DAY, seconds_between
from quotelake.operators.sequences import find_constant_runs, with_lag_and_lead
from quotelake.plans.market.prices import build_price_series
from quotelake.sources.inputs import read_quotes


def find_stale_prices(
    quotes: DataFrame, min_quotes: int = 3, min_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find each coin's runs of unchanged prices spanning at least `min_quotes` and `min_seconds`."""
    runs = find_constant_runs(
        build_price_series(quotes), ["coin_id"], "ingestion_ts", "price", min_quotes
    )
    duration = seconds_between(F.col("first_ts"), F.col("last_ts"))
    return runs.filter(duration >= min_seconds).select(
        "coin_id",
        "first_ts",
        "last_ts",
        "price",
        F.col("length").alias("quotes"),
        F.col("is_last").alias("ongoing"),
    )


def find_price_spikes(quotes: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find quotes priced at least `factor` times higher, or lower, than both adjacent quotes."""
    series = with_lag_and_lead(
        build_price_series(quotes), ["coin_id"], "ingestion_ts", ["price"]
    )
    price = F.col("price")
    previous_price = F.col("previous.price")
    next_price = F.col("next.price")
    is_spike = (price >= factor * previous_price) & (price >= factor * next_price)
    is_dip = (previous_price >= factor * price) & (next_price >= factor * price)
    return series.filter(is_spike | is_dip).select(
        "coin_id",
        "ingestion_ts",
        price,
        previous_price.alias("previous_price"),
        next_price.alias("next_price"),
        F.when(is_spike, "up").otherwise("down").alias("direction"),
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that were unchanged for at least one day in the full history."""
    return find_stale_prices(read_quotes(spark, data_dir))


def price_spike_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price spikes and dips of at least 5x in the full history."""
    return find_price_spikes(read_quotes(spark, data_dir))
