"""SQL MERGE clauses implemented as DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import null_safe_join


def update(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update every matching target row with the source's column values, including nulls.

    `source_df` must have one row per key.
    """
    value_cols = [name for name in source_df.columns if name not in keys]
    updates_df = source_df.select(*keys, F.struct(*value_cols).alias("_new"))
    new_values = F.col("_new")
    assignments = {
        name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
        for name in value_cols
    }
    return (
        null_safe_join(target_df, updates_df, keys, "left")
        .withColumns(assignments)
        .drop("_new")
    )


def find_unmatched_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target. Either side may have duplicate keys."""
    return null_safe_join(
        source_df, target_df.select(*keys).distinct(), keys, "left_anti"
    )


def find_matched_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys present on both sides, deduplicating map-side before the shuffle."""
    tagged_keys_df = target_df.select(*keys, F.lit(True).alias("_in_target")).union(
        source_df.select(*keys, F.lit(False))
    )
    in_both = F.max("_in_target") & ~F.min("_in_target")
    return (
        tagged_keys_df.groupBy(*keys)
        .agg(in_both.alias("_in_both"))
        .filter("_in_both")
        .select(*keys)
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    matched_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Update matched rows and insert unmatched ones. Duplicate target rows are preserved.

    `target_df` is read twice unless `matched_keys_df` provides the result of `find_matched_keys`.
    """
    inserts_df = find_unmatched_rows(
        source_df, target_df if matched_keys_df is None else matched_keys_df, keys
    )
    return update(target_df, source_df, keys).unionByName(
        inserts_df, allowMissingColumns=True
    )


def delete_and_insert(
    target_df: DataFrame, deletes_df: DataFrame, inserts_df: DataFrame
) -> DataFrame:
    """Delete target rows that match `deletes_df` on all its columns, then append `inserts_df`."""
    retained_df = null_safe_join(target_df, deletes_df, deletes_df.columns, "left_anti")
    return retained_df.unionByName(inserts_df, allowMissingColumns=True)
