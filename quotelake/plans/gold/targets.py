"""Compare the models of two targets to preview what a prod build would change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import create_temp_lake
from quotelake.plans.gold.refresh import refresh_daily
from quotelake.plans.silver.merge import merge_into_history
from quotelake.schemas import COIN_DAY
from quotelake.sources.inputs import read_quotes, read_staged_quotes

MEASURES = ("avg_price", "max_market_cap", "total_volume")

# Summation order varies between builds, so floating-point results may differ slightly.
RELATIVE_TOLERANCE = 1e-9


def diff_daily_tables(published: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return the rows `added`, `removed` or `changed` in a candidate daily table.

    Each row includes the measures from both tables, prefixed with `old_` and `new_`.
    """
    old = published.select(
        F.struct(*COIN_DAY).alias("key"), F.struct(*MEASURES).alias("old")
    )
    new = candidate.select(
        F.struct(*COIN_DAY).alias("key"), F.struct(*MEASURES).alias("new")
    )
    measures_match = F.least(
        *(_approx_equal(F.col("old")[name], F.col("new")[name]) for name in MEASURES)
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~measures_match, "changed")
    )
    measure_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in MEASURES
        for side in ("old", "new")
    )
    compared = old.join(new, "key", "full").select(
        "key.*", change_type.alias("difference"), *measure_columns
    )
    return compared.filter(F.col("difference").isNotNull())


def _approx_equal(left: Column, right: Column) -> Column:
    is_close = F.abs(left - right) <= RELATIVE_TOLERANCE * F.least(
        F.abs(left), F.abs(right)
    )
    return left.eqNullSafe(right) | is_close.eqNullSafe(True)


def gold_target_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table for prod, merge the staged quotes, build it for dev, and compare."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    prod = refresh_daily(lake, "prod")
    merge_into_history(lake.history, read_staged_quotes(spark, data_dir))
    return diff_daily_tables(prod.read(), refresh_daily(lake, "dev").read())
