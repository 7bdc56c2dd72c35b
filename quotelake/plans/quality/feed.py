"""Audit a CDC feed for completeness and ordering before applying it to the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import seconds_between
from quotelake.operators.sequences import with_running_aggregates
from quotelake.operators.slices import slice_skewed_keys
from quotelake.plans.silver.changes import is_valid_change
from quotelake.sources.inputs import read_changes


def audit_change_feed(changes: DataFrame) -> DataFrame:
    """Compute daily audit metrics for the feed, based on the producer's timestamps.

    `ignored` counts changes that will not be applied. `missing_so_far` counts missing log positions
    before the day's last change. A change is `backdated` if an earlier log position has a later
    timestamp, which is why changes must not be ordered by timestamp.
    """
    position = F.col("change_id")
    ts = F.col("changed_at")
    delivery_counts = changes.groupBy(
        position, ts, is_valid_change().alias("usable")
    ).count()
    running_stats = with_running_aggregates(
        slice_skewed_keys(delivery_counts, [], "change_id", like=changes),
        keys=[],
        order=[position],
        clock=(F.max, ts),
        first_position=(F.min, position),
        arrived=(F.sum, F.lit(1)),
    )
    missing_count = position - F.col("first_position") + 1 - F.col("arrived")
    backdated_seconds = seconds_between(ts, F.col("clock"))
    return running_stats.groupBy(ts.cast("date").alias("change_date")).agg(
        F.count("*").alias("changes"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.count_if(~F.col("usable")).alias("ignored"),
        F.max(missing_count).alias("missing_so_far"),
        F.count_if(backdated_seconds > 0).alias("backdated"),
        F.floor(F.max(backdated_seconds)).cast("bigint").alias("max_backdated_seconds"),
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the full CDC feed."""
    return audit_change_feed(read_changes(spark, data_dir))
