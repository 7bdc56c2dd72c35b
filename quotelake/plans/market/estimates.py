"""Approximate aggregates using sketches, whose size is independent of the number of quotes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.functions.values import is_finite
from quotelake.lake import create_temp_lake
from quotelake.sources.inputs import read_quotes
from quotelake.sources.versions import TableSpec

COIN_SKETCHES = TableSpec(
    "{target}_gold.coin_sketches",
    {"ingestion_date": "date", "row_count": "bigint", "coins": "binary"},
)

# 2**14 registers use at most 16 kB per day and give a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_daily_coin_sketches(quotes: DataFrame) -> DataFrame:
    """Compute each day's exact row count and a HyperLogLog sketch of its coin ids."""
    # Hash the ids first because the sketch ignores empty strings.
    coin_hash = F.when(F.col("coin_id").isNotNull(), F.xxhash64("coin_id"))
    return quotes.groupBy(ingestion_date()).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(coin_hash, SKETCH_BITS).alias("coins"),
    )


def estimate_distinct_coins(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct coin counts from daily sketches."""
    cumulative_window = Window.orderBy(F.unix_date("ingestion_date"))
    window_7d = cumulative_window.rangeBetween(-6, Window.currentRow)
    return sketches.select(
        "ingestion_date",
        "row_count",
        F.hll_sketch_estimate("coins").alias("coins_day"),
        F.hll_sketch_estimate(F.hll_union_agg("coins").over(window_7d)).alias(
            "coins_7d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("coins").over(cumulative_window)).alias(
            "coins_to_date"
        ),
    )


def estimate_volume_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of the traded volume per day and source list."""
    estimates = F.percentile_approx(
        "total_volume", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        quotes.filter(is_finite("total_volume") & (F.col("total_volume") >= 0))
        .groupBy(ingestion_date(), "source")
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the history and estimate distinct coin counts from them alone."""
    table = create_temp_lake(spark).table(COIN_SKETCHES)
    table.replace(build_daily_coin_sketches(read_quotes(spark, data_dir)))
    return estimate_distinct_coins(table.read())


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume quantiles over the full history."""
    return estimate_volume_quantiles(read_quotes(spark, data_dir))
