"""Salt heavily duplicated rows so that a shuffle can distribute them across tasks.

A random or position-based salt can change when a task is retried, which would drop or duplicate
rows. Instead, duplicates are aggregated to a count and then expanded into numbered copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.corpus import metadata_struct, row_key, get_shuffle_partitions
from quotelake.operators.joins import null_safe_join
from quotelake.sources.scratch import checkpoint_to_parquet

# Lower duplicate counts cause no skew, and are common in corpora mixed over a few epochs.
SALT_MIN_DUPLICATES = 8


def salt_duplicates(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a uniquely named salt column, and return the DataFrame and the column name.

    Rows whose id and text occur together at least `SALT_MIN_DUPLICATES` times each get a distinct
    salt, independent of partitioning. All other rows get null, which has no effect on a hash.
    """
    salt_col = "salt".ljust(max(map(len, docs.columns)) + 1, "_")
    null_salt = F.lit(None).cast("long").alias(salt_col)
    # Check the ids first: this avoids reading the text and rules out hot keys for most corpora.
    has_hot_ids = not _find_hot_keys(docs, F.col("doc_id")).isEmpty()
    if (
        not has_hot_ids
        or (
            hot_keys := checkpoint_to_parquet(_find_hot_keys(docs, row_key()))
        ).isEmpty()
    ):
        return docs.select("*", null_salt), salt_col
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    cold_df, hot_df = (
        null_safe_join(keyed, hot_keys, ["key"], how) for how in ("anti", "semi")
    )
    copies = _replicate_rows(hot_df.groupBy("row").count())
    salted = copies.select("row.*", F.xxhash64(metadata_struct("row"), "copy"))
    return cold_df.select("row.*", null_salt).union(salted), salt_col


def _find_hot_keys(docs: DataFrame, key: Column) -> DataFrame:
    key_counts = docs.select(key.alias("key")).groupBy("key").count()
    return key_counts.filter(F.col("count") >= SALT_MIN_DUPLICATES).select("key")


def _replicate_rows(row_counts: DataFrame) -> DataFrame:
    """Explode each `row` into `count` copies, spread across tasks in chunks of sqrt(count)."""
    chunk_size = F.ceil(F.sqrt("count"))
    chunk_starts = F.sequence(F.lit(0).cast("long"), F.col("count") - 1, chunk_size)
    copy_ids = F.sequence("start", F.least(F.col("start") + chunk_size, "count") - 1)
    partition_keys = "row.text", metadata_struct("row"), "start"
    return (
        row_counts.withColumn("start", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(row_counts.sparkSession), *partition_keys)
        .select("row", F.explode(copy_ids).alias("copy"))
    )
