"""Correlations of daily returns with the largest coins by market cap."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.values import is_finite
from quotelake.plans.market.prices import compute_daily_returns, filter_positive_quotes
from quotelake.schemas import COIN_DAY
from quotelake.sources.inputs import read_quotes


def compute_benchmark_correlations(
    quotes: DataFrame, num_benchmarks: int = 20, min_days: int = 20
) -> DataFrame:
    """Compute the correlation and beta of each coin's daily returns against the largest coins.

    The two broadcasts hold at most `num_benchmarks` rows and `num_benchmarks` rows per day, so the
    cost is linear in the number of coins and the returns are not reshuffled.
    """
    top_coins = (
        filter_positive_quotes(quotes, "current_price")
        .filter(is_finite("market_cap"))
        .groupBy("coin_id")
        .agg(F.max("market_cap").alias("peak_cap"))
        .orderBy(F.desc("peak_cap"), "coin_id")
        .limit(num_benchmarks)
    )
    returns = compute_daily_returns(quotes).select(*COIN_DAY, "log_return").dropna()
    benchmarks = returns.join(F.broadcast(top_coins), "coin_id").select(
        F.col("coin_id").alias("benchmark_id"),
        "ingestion_date",
        F.col("log_return").alias("benchmark_return"),
    )

    coin_return = F.col("log_return")
    benchmark_return = F.col("benchmark_return")
    # Order the operands by coin id so that (a, b) and (b, a) give exactly the same covariance.
    is_coin_first = F.col("coin_id") < F.col("benchmark_id")
    covariance = F.covar_pop(
        F.when(is_coin_first, coin_return).otherwise(benchmark_return),
        F.when(is_coin_first, benchmark_return).otherwise(coin_return),
    )
    stddev_product = F.sqrt(_variance(coin_return) * _variance(benchmark_return))
    return (
        returns.join(F.broadcast(benchmarks), "ingestion_date")
        .filter(F.col("coin_id") != F.col("benchmark_id"))
        .groupBy("coin_id", "benchmark_id")
        .agg(
            F.count("*").alias("days"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
            F.try_divide(covariance, _variance(benchmark_return)).alias("beta"),
        )
        .filter(F.col("days") >= min_days)
    )


def _variance(values: Column) -> Column:
    """Return the population variance, or null for constant values to avoid floating-point noise."""
    return F.when(F.min(values) < F.max(values), F.var_pop(values))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every coin with the 20 largest coins over the full history."""
    return compute_benchmark_correlations(read_quotes(spark, data_dir))
