"""Merge each batch with standard SQL MERGE semantics, without deduplicating the source."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.groups import max_row_per_key
from quotelake.operators.joins import null_safe_join
from quotelake.operators.merge import find_unmatched_rows, update
from quotelake.plans.silver.drills import compute_batch_totals
from quotelake.plans.silver.merge import merge_into_history
from quotelake.schemas import QUOTE, QUOTE_KEY, QUOTE_PRECEDENCE
from quotelake.sources.inputs import read_quotes, read_staged_quotes
from quotelake.sources.scratch import checkpoint_to_parquet
from quotelake.sources.versions import TableSpec

AMBIGUOUS_BATCHES = TableSpec("audit.ambiguous_batches", QUOTE, appendable=True)


def merge_strictly(lake: Lake, staged: DataFrame, load: str | None = None) -> DataFrame:
    """Merge the unambiguous batches and return the rejected ones with their `clashing_keys` count.

    If multiple staged rows match one stored row, their whole batch is rejected and quarantined in
    `audit.ambiguous_batches`. Unmatched duplicates are all inserted. Batches are validated against
    the base version of the merge commit, even when a `load` is retried.
    """
    history = lake.history
    load = load or f"strict-{uuid4().hex}"
    days = merge_into_history(history, staged, load, rule=_merge_unambiguous)
    base_version = history.version(history.version_of(load).number - 1)
    rejected_batches = checkpoint_to_parquet(
        _find_ambiguous_batches(history.read(days, base_version), staged)
    )
    rejected_rows = null_safe_join(
        staged, rejected_batches, ["ingestion_ts"], "left_semi"
    )
    lake.table(AMBIGUOUS_BATCHES).append(rejected_rows, load)
    return rejected_batches


def _find_ambiguous_batches(stored: DataFrame, staged: DataFrame) -> DataFrame:
    key_counts = staged.dropna(subset="coin_id").groupBy(*QUOTE_KEY).count()
    stored_keys = stored.select(*QUOTE_KEY).distinct()
    conflicts = null_safe_join(
        key_counts.filter(F.col("count") > 1), stored_keys, QUOTE_KEY, "left_semi"
    )
    return conflicts.groupBy("ingestion_ts").agg(F.count("*").alias("clashing_keys"))


def _merge_unambiguous(
    stored: DataFrame, staged: DataFrame, shared: DataFrame
) -> DataFrame:
    rejected_batches = checkpoint_to_parquet(_find_ambiguous_batches(shared, staged))
    staged = null_safe_join(staged, rejected_batches, ["ingestion_ts"], "left_anti")
    updates = max_row_per_key(
        staged.dropna(subset="coin_id"), QUOTE_KEY, QUOTE_PRECEDENCE
    )
    inserts = find_unmatched_rows(staged, shared, QUOTE_KEY)
    return update(stored, updates, QUOTE_KEY).unionByName(
        inserts, allowMissingColumns=True
    )


def merge_strict_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict merge and return the totals and conflicting key count of each stored batch."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    rejected_batches = merge_strictly(lake, read_staged_quotes(spark, data_dir))
    totals = compute_batch_totals(lake.history.read())
    return totals.join(rejected_batches, "ingestion_ts", "left").fillna(
        {"clashing_keys": 0}
    )
