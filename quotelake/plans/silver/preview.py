"""Dry-run a merge: report its effects without writing any data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.calendars import filter_to_matching_days
from quotelake.operators.groups import max_row_per_key
from quotelake.operators.joins import null_safe_join
from quotelake.schemas import QUOTE, QUOTE_KEY, QUOTE_PRECEDENCE
from quotelake.sources.inputs import read_quotes, read_staged_quotes


def preview_merge(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the rows of each staged batch by merge outcome."""
    has_id = F.col("coin_id").isNotNull()
    values = F.struct(*QUOTE_PRECEDENCE)
    # All stored rows for a key equal the staged row if and only if their min and max both do.
    stored = (
        filter_to_matching_days(history.filter(has_id), staged, "ingestion_ts")
        .groupBy(*QUOTE_KEY)
        .agg(F.min(values).alias("least"), F.max(values).alias("greatest"))
    )
    deduplicated = max_row_per_key(
        staged, QUOTE_KEY, QUOTE_PRECEDENCE, F.count("*").alias("rows")
    )
    is_unchanged = (F.col("least") == values) & (F.col("greatest") == values)
    return (
        deduplicated.join(stored, list(QUOTE_KEY), "left")
        .groupBy("ingestion_ts")
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum(F.when(~has_id, F.col("rows")).otherwise(0)).alias("null_id_rows"),
            F.sum(F.when(has_id, F.col("rows") - 1).otherwise(0)).alias(
                "superseded_rows"
            ),
            F.count_if(has_id & F.col("least").isNull()).alias("inserts"),
            F.count_if(~is_unchanged).alias("updates"),
            F.count_if(is_unchanged).alias("unchanged"),
        )
    )


def find_key_conflicts(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the duplicate staged keys and their effect on a merge without deduplication."""
    duplicate_keys = (
        staged.filter(F.col("coin_id").isNotNull())
        .groupBy(*QUOTE)
        .count()
        .groupBy(*QUOTE_KEY)
        .agg(
            F.sum("count").alias("staged_rows"),
            F.count("*").alias("variants"),
            F.count_distinct("page_number").alias("pages"),
        )
        .filter(F.col("staged_rows") > 1)
    )
    filtered_history = filter_to_matching_days(history, staged, "ingestion_ts")
    history_counts = filtered_history.groupBy(*QUOTE_KEY).agg(
        F.count("*").alias("history_rows")
    )
    effect = F.when(F.col("history_rows") > 0, "fails").otherwise("inserts_repeats")
    conflicts = null_safe_join(duplicate_keys, history_counts, QUOTE_KEY, "left")
    return conflicts.fillna({"history_rows": 0}).withColumn("effect", effect)


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge of all staged quotes."""
    return preview_merge(
        read_quotes(spark, data_dir), read_staged_quotes(spark, data_dir)
    )


def staging_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys across all staged quotes."""
    return find_key_conflicts(
        read_quotes(spark, data_dir), read_staged_quotes(spark, data_dir)
    )
