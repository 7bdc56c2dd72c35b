"""Upsert staged quotes into the history table, keyed by coin and ingestion timestamp."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.lake import create_temp_lake
from quotelake.operators.groups import max_row_per_key
from quotelake.operators.merge import find_matched_keys, upsert
from quotelake.schemas import QUOTE_KEY, QUOTE_PRECEDENCE
from quotelake.sources.inputs import read_quotes, read_staged_quotes
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet
from quotelake.sources.tables import TableChange, PendingCommit, Table
from quotelake.sources.versions import Version

# Takes the stored rows of the partitions to rewrite, the staged rows and the matched keys with a
# non-null coin_id, and returns the rows to write.
MergeRule = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

_HOUR = "unix_date(date(ingestion_ts)) * 24 + hour(ingestion_ts)"


def merge_quotes(
    stored: DataFrame, staged: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Upsert the staged quotes into the stored quotes and return the result.

    Staged rows are deduplicated by key, keeping the one fetched last. Rows with a null `coin_id`
    never match, so they are all inserted.
    """
    has_id = F.col("coin_id").isNotNull()
    deduplicated = max_row_per_key(staged.filter(has_id), QUOTE_KEY, QUOTE_PRECEDENCE)
    merged = upsert(stored, deduplicated, QUOTE_KEY, shared)
    return merged.unionByName(staged.filter(~has_id), allowMissingColumns=True)


@releasing_stashes()
def merge_into_history(
    history: Table,
    staged: DataFrame,
    load: str | None = None,
    rule: MergeRule = merge_quotes,
) -> list[str]:
    """Merge in a single commit, at most once per `load`, and return the days with staged rows.

    The key determines the date partition, so all other partitions are pruned. A partition is
    rewritten only if it already contains a staged key. New quotes, the common case, are appended.
    """
    planner, days = _build_merge_planner(history, staged, rule)
    history.change(planner, days, load)
    return days


@releasing_stashes()
def prepare_merge(history: Table, staged: DataFrame) -> PendingCommit:
    """Prepare a merge and return the pending commit to pass to `history.commit`."""
    return history.prepare(*_build_merge_planner(history, staged, merge_quotes))


def _build_merge_planner(
    history: Table, staged: DataFrame, rule: MergeRule
) -> tuple[Callable[[Version], TableChange], list[str]]:
    """Return a function that plans the merge against a version, and the days with staged rows.

    Stored rows are filtered by hour because the date range bounds the number of distinct hours,
    but not the number of batches.
    """
    day_hours = staged.select(ingestion_date(), F.expr(_HOUR)).distinct().collect()
    days = sorted({str(day) for day, _ in day_hours})
    # Build the predicate as SQL, because creating thousands of literal columns is slow.
    hours = ", ".join(str(hour) for _, hour in day_hours if hour is not None)
    in_staged_hour = F.expr(f"{_HOUR} IN ({hours})") if hours else F.lit(False)
    return partial(_plan_merge, history, staged, rule, days, in_staged_hour), days


def _plan_merge(
    history: Table,
    staged: DataFrame,
    rule: MergeRule,
    days: Collection[str],
    in_staged_hour: Column,
    base: Version,
) -> TableChange:
    """Find the partitions to rewrite and the quotes to insert in one scan of the stored keys."""
    candidates = history.read(days, base).filter(in_staged_hour)
    matched_keys = checkpoint_to_parquet(
        find_matched_keys(candidates, staged, QUOTE_KEY).filter(
            F.col("coin_id").isNotNull()
        )
    )
    days_to_rewrite = history.days_of(matched_keys)
    return TableChange(
        rule(history.read(days_to_rewrite, base), staged, matched_keys),
        replaces=days_to_rewrite,
    )


def merge_staging_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staging table into the history table and return the full history."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    staged = lake.staging.replace(read_staged_quotes(spark, data_dir))
    merge_into_history(lake.history, staged)
    return lake.history.read()
