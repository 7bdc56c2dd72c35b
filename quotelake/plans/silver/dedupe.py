"""Deduplicate the history table by coin ID and batch timestamp, and compact its files."""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.groups import max_row_per_key
from quotelake.operators.joins import null_safe_join
from quotelake.schemas import QUOTE, QUOTE_KEY, QUOTE_PRECEDENCE
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet
from quotelake.sources.tables import TableChange
from quotelake.sources.versions import TableSpec, Version

SURPLUS_QUOTES = TableSpec("audit.surplus_quotes", QUOTE, appendable=True)


@releasing_stashes()
def dedupe_history(lake: Lake, days: Collection[str] | None = None) -> None:
    """Deduplicate and compact the given date partitions, or all partitions by default.

    Duplicates and rows with a null coin ID are saved to `audit.surplus_quotes` before removal. Only
    the key columns are read from partitions that are already clean and compacted.
    """
    history = lake.history
    audit_table = lake.table(SURPLUS_QUOTES)

    def plan_rewrite(base: Version) -> TableChange:
        invalid_keys = checkpoint_to_parquet(
            _find_duplicate_or_null_keys(history.read(days, base))
        )
        days_to_rewrite = {*history.days_of(invalid_keys), *base.scattered_days(days)}
        deduplicated_rows, rejected_rows = _split_duplicates(
            history.read(days_to_rewrite, base), invalid_keys
        )
        if base.spec.columns.items() - audit_table.version().spec.columns.items():
            audit_table.add_columns(base.spec.columns)
        audit_table.append(rejected_rows, load=_build_load_name(base, days_to_rewrite))
        return TableChange(deduplicated_rows, replaces=days_to_rewrite)

    history.change(plan_rewrite, days)


def _find_duplicate_or_null_keys(stored: DataFrame) -> DataFrame:
    key_counts = stored.groupBy(*QUOTE_KEY).count()
    return key_counts.filter((F.col("count") > 1) | F.col("coin_id").isNull()).select(
        *QUOTE_KEY
    )


def _split_duplicates(
    stored: DataFrame, invalid_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the highest-precedence row per key, and the rejected duplicate or null-ID rows.

    Only rows matching `invalid_keys` are compared. They are checkpointed with a unique row ID,
    which is the only way to distinguish exact duplicates.
    """
    valid_rows = null_safe_join(stored, invalid_keys, QUOTE_KEY, "left_anti")
    candidates = null_safe_join(stored, invalid_keys, QUOTE_KEY, "left_semi")
    candidates = checkpoint_to_parquet(
        candidates.withColumn("number", F.monotonically_increasing_id())
    )

    retained_rows = max_row_per_key(
        candidates.dropna(subset="coin_id"), QUOTE_KEY, QUOTE_PRECEDENCE
    )
    rejected_rows = candidates.join(
        retained_rows.select("number"), "number", "left_anti"
    )
    return valid_rows.unionByName(retained_rows.drop("number")), rejected_rows


def _build_load_name(base: Version, days: Collection[str]) -> str:
    """Derive a deterministic load name from the input files so that retries are idempotent."""
    files = repr(sorted(base.writes_on(days).items()))
    return f"dedupe-{hashlib.sha256(files.encode()).hexdigest()}"


def silver_dedupe_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the full history table, and return the result."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    dedupe_history(lake)
    return lake.history.read()
