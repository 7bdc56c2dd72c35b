"""Gap-based sessionization that avoids sorting all of a key's events in one task.

Events in the same gap-sized time bucket always share a session. Each bucket is first aggregated to
its min and max time, so the per-key window is bounded by the time range, not the event count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import time_bucket_index, seconds_between
from quotelake.operators.joins import null_safe_join


def build_sessions(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Return `first_at` and `last_at` per session. A gap over `gap_seconds` starts a new one."""
    return (
        _aggregate_time_buckets(events_df, keys, time_col, gap_seconds)
        .drop("_period")
        .distinct()
    )


def with_session(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Add the session's `first_at` and `last_at` to each event."""
    bucketed_events_df = events_df.withColumn(
        "_period", time_bucket_index(F.col(time_col), gap_seconds)
    )
    session_bounds_df = _aggregate_time_buckets(events_df, keys, time_col, gap_seconds)
    return null_safe_join(
        bucketed_events_df, session_bounds_df, [*keys, "_period"]
    ).drop("_period")


def _aggregate_time_buckets(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("_period")
    idle_seconds = seconds_between(F.lag("_last").over(key_window), F.col("_first"))
    return (
        events_df.groupBy(
            *keys, time_bucket_index(F.col(time_col), gap_seconds).alias("_period")
        )
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn(
            "_start",
            F.when(idle_seconds <= gap_seconds, None).otherwise(F.col("_first")),
        )
        .withColumn("first_at", F.max("_start").over(key_window))
        .withColumn(
            "last_at", F.max("_last").over(Window.partitionBy(*keys, "first_at"))
        )
        .select(*keys, "_period", "first_at", "last_at")
    )
