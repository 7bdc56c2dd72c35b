"""Metrics over each coin's ordered quotes, with skewed coins split across tasks."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.times import (
    SECONDS_PER_DAY,
    ingestion_date,
    next_midnight,
    seconds_between,
)
from quotelake.operators.sequences import with_lag_and_lead, with_running_aggregates
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.plans.market.prices import coin_daily_window, build_price_series
from quotelake.sources.inputs import read_quotes


def compute_time_weighted_prices(quotes: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per coin and day.

    Each price is weighted by the time until the next quote or midnight, whichever comes first.
    """
    ts = F.col("ingestion_ts")
    series = with_lag_and_lead(
        build_price_series(quotes), ["coin_id"], "ingestion_ts", ["ingestion_ts"]
    )
    duration = seconds_between(ts, F.least("next.ingestion_ts", next_midnight(ts)))
    covered_seconds = F.sum("held").cast("double")
    return (
        series.withColumn("held", duration)
        .groupBy("coin_id", ingestion_date())
        .agg(
            (F.sum(F.col("price") * F.col("held")) / covered_seconds).alias(
                "weighted_price"
            ),
            F.avg("price").alias("plain_price"),
            covered_seconds.alias("covered_seconds"),
        )
    )


def compute_price_ema(
    quotes: DataFrame, half_life_seconds: float = SECONDS_PER_DAY
) -> DataFrame:
    """Compute the exponential moving average (EMA) of each coin's price at each day's last quote.

    Quotes may be irregularly spaced. The recurrence expands to a weighted sum: each price starts
    with a weight of one minus the decay factor since the previous quote, then decays exponentially.
    Quotes can therefore be summed per day in any order, and only the daily sums are accumulated
    sequentially.
    """
    ts = F.col("ingestion_ts")

    def compute_log_decay(start: Column, end: Column) -> Column:
        return seconds_between(start, end) * (math.log(0.5) / half_life_seconds)

    series = with_lag_and_lead(
        build_price_series(quotes), ["coin_id"], "ingestion_ts", ["ingestion_ts"]
    )
    weight = F.coalesce(
        -F.expm1(compute_log_decay(F.col("previous.ingestion_ts"), ts)), F.lit(1.0)
    )
    decay_to_midnight = F.exp(compute_log_decay(ts, next_midnight(ts)))
    daily_contribution = F.sum(F.col("price") * weight * decay_to_midnight) / F.max(
        decay_to_midnight
    )
    daily_stats = series.groupBy("coin_id", ingestion_date()).agg(
        F.max(ts).alias("last_ts"),
        F.max_by("price", ts).alias("price"),
        daily_contribution.alias("level"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )

    def accumulate_ema(acc: Column, day: Column) -> Column:
        previous = F.element_at(acc, -1)
        decayed_ema = previous["level"] * F.exp(
            compute_log_decay(previous["last_ts"], day["last_ts"])
        )
        return F.array_append(acc, day.withField("level", day["level"] + decayed_ema))

    sorted_days = F.sort_array(F.collect_list(F.struct(*daily_stats.columns[1:])))
    days_by_coin = daily_stats.groupBy("coin_id").agg(sorted_days.alias("days"))
    ema_array = F.aggregate(
        F.slice("days", 2, F.size("days")), F.array(F.get("days", 0)), accumulate_ema
    )
    daily_emas = days_by_coin.select("coin_id", F.inline(ema_array))

    # Clamp to the running price range so that rounding errors cannot make a constant price drift.
    low = F.min("low").over(coin_daily_window())
    high = F.max("high").over(coin_daily_window())
    smoothed_price = F.greatest(low, F.least(high, "level")).alias("smoothed_price")
    return daily_emas.select(
        "coin_id", "ingestion_date", "last_ts", "price", smoothed_price
    )


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown and when its price first recovered to the prior peak."""
    ts, price = F.col("ingestion_ts"), F.col("price")
    peak_sort_key = F.struct((-price).alias("negated_price"), ts)
    series = with_running_aggregates(
        build_price_series(quotes), ["coin_id"], [ts], peak=(F.min, peak_sort_key)
    )
    peak_price = -F.col("peak.negated_price")
    at_peak_ts = F.when(price == peak_price, ts)

    # A drawdown ends at the next quote that equals its running peak, in this slice or a later one.
    preceding_frame = (Window.unboundedPreceding, -1)
    later_quotes_window = (
        Window.partitionBy("coin_id", SLICE_COLUMN)
        .orderBy(ts.desc())
        .rowsBetween(*preceding_frame)
    )
    later_slices_window = (
        Window.partitionBy("coin_id")
        .orderBy(F.desc(SLICE_COLUMN))
        .rowsBetween(*preceding_frame)
    )
    drawdown = F.struct(
        (price / peak_price).alias("ratio"),
        ts.alias("trough_ts"),
        peak_price.alias("peak_price"),
        F.col("peak.ingestion_ts").alias("peak_ts"),
        F.min(at_peak_ts).over(later_quotes_window).alias("recovered_ts"),
    )
    recovered_ts = F.coalesce(
        "fall.recovered_ts", F.min("at_peak_ts").over(later_slices_window)
    )
    return (
        series.withColumn("fall", drawdown)
        .groupBy("coin_id", SLICE_COLUMN)
        .agg(F.min("fall").alias("fall"), F.min(at_peak_ts).alias("at_peak_ts"))
        .withColumn("fall", F.col("fall").withField("recovered_ts", recovered_ts))
        .groupBy("coin_id")
        .agg(F.min("fall").alias("fall"))
        .select(
            "coin_id",
            (1 - F.col("fall.ratio")).alias("drawdown"),
            "fall.peak_price",
            "fall.peak_ts",
            "fall.trough_ts",
            "fall.recovered_ts",
        )
    )


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted average prices over the full history."""
    return compute_time_weighted_prices(read_quotes(spark, data_dir))


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price EMA over the full history with a one-day half-life."""
    return compute_price_ema(read_quotes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown over the full history."""
    return compute_max_drawdowns(read_quotes(spark, data_dir))
