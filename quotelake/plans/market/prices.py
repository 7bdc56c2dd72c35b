"""Cleaned views of the quote history, shared by the price analyses.

Each view is a single aggregation with partial aggregation before the shuffle. Daily views have at
most one row per coin and day, so downstream per-coin windows are bounded by the number of days,
regardless of skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.functions.values import is_positive
from quotelake.operators.groups import max_row_per_key
from quotelake.operators.slices import slice_skewed_keys
from quotelake.schemas import COIN_DAY, QUOTE_KEY


def filter_positive_quotes(quotes: DataFrame, *measures: str) -> DataFrame:
    """Keep quotes with a non-null coin ID and finite, positive values for all given measures."""
    for measure in measures:
        quotes = quotes.filter(is_positive(measure))
    return quotes.filter(F.col("coin_id").isNotNull())


def deduplicate_batch_prices(quotes: DataFrame) -> DataFrame:
    """Keep one valid `price` per coin and batch, preferring the last page, then the highest price."""
    valid_quotes = filter_positive_quotes(quotes, "current_price")
    prices = valid_quotes.select(
        *QUOTE_KEY, "page_number", F.col("current_price").alias("price")
    )
    return max_row_per_key(prices, QUOTE_KEY, ["page_number", "price"])


def build_price_series(quotes: DataFrame) -> DataFrame:
    """Apply `deduplicate_batch_prices` and slice skewed coins for the `sequences` operators."""
    prices = deduplicate_batch_prices(quotes).drop("page_number")
    return slice_skewed_keys(prices, ["coin_id"], "ingestion_ts", like=quotes)


def get_daily_closes(quotes: DataFrame, *extra_measures: str) -> DataFrame:
    """Return each coin's last valid price per day as `close`, with that quote's `extra_measures`.

    Only quotes whose extra measures are also positive are considered.
    """
    order_by = ["ingestion_ts", "page_number", "current_price", *extra_measures]
    valid_quotes = filter_positive_quotes(quotes, "current_price", *extra_measures)
    closing_quotes = max_row_per_key(
        valid_quotes.select("coin_id", ingestion_date(), *order_by), COIN_DAY, order_by
    )
    return closing_quotes.select(
        *COIN_DAY, F.col("current_price").alias("close"), *extra_measures
    )


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Return daily closes with `log_return`, which is null if the previous day has no close."""
    close = F.col("close")
    return get_daily_closes(quotes).withColumn(
        "log_return", F.log(close / previous_day_value(close))
    )


def get_daily_peak_caps(quotes: DataFrame) -> DataFrame:
    """Return the maximum valid market cap per coin and day."""
    return (
        filter_positive_quotes(quotes, "market_cap")
        .groupBy("coin_id", ingestion_date())
        .agg(F.max("market_cap").alias("max_market_cap"))
    )


def coin_daily_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by ingestion date."""
    return Window.partitionBy("coin_id").orderBy(F.unix_date("ingestion_date"))


def trailing_days_window(days: int) -> WindowSpec:
    """Return a per-coin window over the last `days` calendar days, including the current row's."""
    return coin_daily_window().rangeBetween(1 - days, Window.currentRow)


def previous_day_value(value: Column) -> Column:
    """Return the coin's `value` for the previous calendar day, or null if that day has no row."""
    gap_days = F.date_diff(
        "ingestion_date", F.lag("ingestion_date").over(coin_daily_window())
    )
    return F.when(gap_days == 1, F.lag(value).over(coin_daily_window()))
