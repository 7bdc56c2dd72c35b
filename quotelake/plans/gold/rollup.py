"""The daily measures rolled up to weeks, months and all time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.sources.inputs import read_quotes

# The function that merges each partial aggregate across disjoint sets of quotes.
PARTIAL_MEASURES = {
    "row_count": F.sum,
    "priced_rows": F.sum,
    "price_sum": F.sum,
    "max_market_cap": F.max,
    "total_volume": F.sum,
}


def compute_daily_partials(quotes: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates per coin and day, with the mean as a sum and a count."""
    return quotes.groupBy("coin_id", ingestion_date()).agg(
        F.count("*").alias("row_count"),
        F.count("current_price").alias("priced_rows"),
        F.sum("current_price").alias("price_sum"),
        F.max("market_cap").alias("max_market_cap"),
        F.sum("total_volume").alias("total_volume"),
    )


def combine_partials(partials: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates per key and add the mean price over the underlying quotes."""
    measures = (
        agg_func(name).alias(name) for name, agg_func in PARTIAL_MEASURES.items()
    )
    combined = partials.groupBy(*keys).agg(*measures)
    return combined.withColumn("avg_price", F.try_divide("price_sum", "priced_rows"))


def roll_up(quotes: DataFrame) -> DataFrame:
    """Aggregate the measures by week, month and all time, both per coin and market-wide.

    Quotes are pre-aggregated by day, so only daily rows are exploded into the six grouping sets.
    """
    periods = F.create_map(
        *(F.lit("week"), F.trunc("ingestion_date", "week")),
        *(F.lit("month"), F.trunc("ingestion_date", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    all_coins = F.col("all_coins")
    exploded = (
        compute_daily_partials(quotes)
        .select("*", F.explode(periods).alias("grain", "period_start"))
        .withColumn("all_coins", F.explode(F.lit([False, True])))
        .withColumn("coin_id", F.when(~all_coins, F.col("coin_id")))
    )
    keys = ["grain", "period_start", "all_coins", "coin_id"]
    return combine_partials(exploded, *keys).select(
        *keys,
        "row_count",
        F.when(~all_coins, F.col("avg_price")).alias("avg_price"),
        "max_market_cap",
        "total_volume",
    )


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rollup over the full history."""
    return roll_up(read_quotes(spark, data_dir))
