"""Validate staged batches before loading and quarantine those with too many invalid quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.values import is_positive
from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.joins import null_safe_join
from quotelake.plans.silver.merge import merge_into_history
from quotelake.schemas import QUOTE
from quotelake.sources.inputs import read_quotes, read_staged_quotes
from quotelake.sources.scratch import checkpoint_to_parquet
from quotelake.sources.versions import TableSpec

HELD_QUOTES = TableSpec("audit.held_quotes", QUOTE, appendable=True)

MAX_BAD_PERCENT = 5


def get_batch_verdicts(
    staged: DataFrame, max_bad_percent: float = MAX_BAD_PERCENT
) -> DataFrame:
    """Mark each batch `held` if its invalid rows exceed `max_bad_percent`, otherwise `published`.

    A valid row has a non-null coin ID and a positive price.
    """
    is_valid = F.col("coin_id").isNotNull() & is_positive("current_price")
    row_count = F.count("*")
    invalid_count = row_count - F.count_if(is_valid)
    status = F.when(
        100 * invalid_count > max_bad_percent * row_count, "held"
    ).otherwise("published")
    return staged.groupBy("ingestion_ts").agg(
        row_count.alias("staged_rows"),
        invalid_count.alias("bad_rows"),
        status.alias("status"),
    )


def merge_through_gate(
    lake: Lake,
    staged: DataFrame,
    load: str | None = None,
    max_bad_percent: float = MAX_BAD_PERCENT,
) -> DataFrame:
    """Merge the batches that pass, whole. Put the others in `audit.held_quotes`, and list them."""
    batch_statuses = get_batch_verdicts(staged, max_bad_percent)
    failed_batches = checkpoint_to_parquet(
        batch_statuses.filter(F.col("status") == "held").select("ingestion_ts")
    )
    lake.table(HELD_QUOTES).append(
        null_safe_join(staged, failed_batches, ["ingestion_ts"], "left_semi"), load
    )
    merge_into_history(
        lake.history,
        null_safe_join(staged, failed_batches, ["ingestion_ts"], "left_anti"),
        load,
    )
    return failed_batches


def load_with_quality_gate(
    lake: Lake,
    staged: DataFrame,
    load: str | None = None,
    max_bad_percent: float = MAX_BAD_PERCENT,
) -> DataFrame:
    """Run the quality-gated merge and return each batch's status and resulting history row count."""
    merge_through_gate(lake, staged, load, max_bad_percent)
    batch_statuses = checkpoint_to_parquet(get_batch_verdicts(staged, max_bad_percent))
    stored = lake.history.read(lake.history.days_of(batch_statuses))
    row_counts = stored.groupBy("ingestion_ts").agg(F.count("*").alias("history_rows"))
    return batch_statuses.join(row_counts, "ingestion_ts", "left").fillna(
        {"history_rows": 0}
    )


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality-gated load for all staged batches."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    return load_with_quality_gate(lake, read_staged_quotes(spark, data_dir))
