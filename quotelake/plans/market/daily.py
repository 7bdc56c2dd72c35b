"""Daily series per coin: candles, forward-filled closes, rolling statistics and traded volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.functions.values import is_finite
from quotelake.plans.market import prices
from quotelake.schemas import COIN_DAY
from quotelake.sources.inputs import read_quotes


def candles(quotes: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per coin and day."""
    return (
        prices.deduplicate_batch_prices(quotes)
        .groupBy("coin_id", ingestion_date())
        .agg(
            F.min_by("price", "ingestion_ts").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "ingestion_ts").alias("close"),
            F.count("*").alias("quotes"),
        )
    )


def forward_fill_closes(quotes: DataFrame) -> DataFrame:
    """Return a close for every day in each coin's date range, forward-filling missing days."""
    next_close_date = F.lead("ingestion_date").over(prices.coin_daily_window())
    closes = prices.get_daily_closes(quotes).withColumns(
        {
            "days_held": F.coalesce(
                F.date_diff(next_close_date, "ingestion_date"), F.lit(1)
            ),
            "own_return": F.col("close")
            / F.lag("close").over(prices.coin_daily_window())
            - 1,
        }
    )
    days_stale = F.col("days_stale")
    day_offsets = F.explode(F.sequence(F.lit(0), F.col("days_held") - 1))
    return closes.withColumn("days_stale", day_offsets).select(
        "coin_id",
        F.date_add("ingestion_date", days_stale).alias("price_date"),
        "close",
        days_stale,
        F.when(days_stale == 0, F.col("own_return")).otherwise(0.0).alias("day_return"),
    )


def compute_rolling_statistics(quotes: DataFrame) -> DataFrame:
    """Compute moving averages of closes and volatility of log returns, skipping missing days."""
    window_7d = prices.trailing_days_window(7)
    window_30d = prices.trailing_days_window(30)
    return prices.compute_daily_returns(quotes).select(
        *COIN_DAY,
        "close",
        F.avg("close").over(window_7d).alias("mean_7d"),
        F.avg("close").over(window_30d).alias("mean_30d"),
        F.count("log_return").over(window_30d).alias("returns_30d"),
        F.stddev_samp("log_return").over(window_30d).alias("volatility_30d"),
    )


def compute_traded_volumes(quotes: DataFrame) -> DataFrame:
    """Compute traded volume per coin and day, and the factor by which summed snapshots overcount.

    Each quote reports trailing 24-hour volume, so the day's last valid value covers that day.
    """
    volume = F.col("total_volume")
    valid_quotes = quotes.filter(
        F.col("coin_id").isNotNull() & is_finite("total_volume") & (volume >= 0)
    )
    daily_volumes = valid_quotes.groupBy("coin_id", ingestion_date()).agg(
        F.count("*").alias("snapshots"),
        F.sum(volume).alias("summed_volume"),
        F.max_by(volume, F.struct("ingestion_ts", "page_number", volume)).alias(
            "traded_volume"
        ),
    )
    return daily_volumes.withColumn(
        "overcount", F.try_divide("summed_volume", "traded_volume")
    )


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily candles over the full history."""
    return candles(read_quotes(spark, data_dir))


def daily_close_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward-filled daily closes over the full history."""
    return forward_fill_closes(read_quotes(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling price statistics over the full history."""
    return compute_rolling_statistics(read_quotes(spark, data_dir))


def daily_traded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traded volumes over the full history."""
    return compute_traded_volumes(read_quotes(spark, data_dir))
