"""Calendars of observed dates, for computations that skip days without data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_observed_calendar(df: DataFrame, day_col: str) -> DataFrame:
    """Return the distinct days with their `day_index`, `previous_day` and `next_day`.

    The result has one row per day regardless of the size of `df`, so a single-partition sort is
    safe. It has a broadcast hint because shuffling by day would concentrate rows in a few tasks.
    """
    day_window = Window.orderBy(day_col)
    days_df = df.select(day_col).distinct()
    return F.broadcast(
        days_df.select(
            day_col,
            F.row_number().over(day_window).alias("day_index"),
            F.lag(day_col).over(day_window).alias("previous_day"),
            F.lead(day_col).over(day_window).alias("next_day"),
        )
    )


def filter_to_matching_days(
    df: DataFrame, reference_df: DataFrame, time_col: str
) -> DataFrame:
    """Keep rows whose `time_col` falls on a day present in `reference_df`, to reduce join input.

    Also filters on the min/max day, since a range is pushed down to the Parquet scan and the IN
    list is not.
    """
    day = F.col(time_col).cast("date")
    days = [
        value for (value,) in reference_df.select(day).distinct().dropna().collect()
    ]
    min_day = min(days, default=None)
    max_day = max(days, default=None)
    return df.filter(day.between(min_day, max_day) & day.isin(days))
