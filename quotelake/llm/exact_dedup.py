"""Exact deduplication with deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (the
`name` column). Pairs of adjacent ids are encoded the same way, level by level, until each text has
a single id. Two texts get the same id if and only if they are byte-identical. Hashes are used only
to partition blocks, never to test them for equality.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.values import evaluate_once
from quotelake.llm.corpus import (
    read_documents,
    row_key,
    select_rows_by_key,
    text_or_empty,
)
from quotelake.llm.repeats import salt_duplicates
from quotelake.operators.joins import null_safe_join
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet

BLOCK_BYTES = 2048

# Maximum number of hot values per level that get their ids through a broadcast join. Any other
# value accounts for less than 1 / `MAX_HOT_VALUES` of the rows, or has under `HOT_MIN_ROWS` rows.
MAX_HOT_VALUES = 4096
HOT_MIN_ROWS = 100

# Id bit layout, high to low: 6 for the level, 24 for the bucket, 32 for the rank within the bucket.
_NUM_BUCKETS = (1 << 24) - 1
_BUCKET_SHIFT, _LEVEL_SHIFT = 32, 56

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and duplicate group size for every document."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("key")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row with the largest `doc_id`."""
    return select_rows_by_key(
        docs, find_exact_duplicates(docs, block_bytes).filter("kept")
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    These are followed by the text's integer `identity` and the row's `key`. Each duplicate group
    keeps the row with the largest `doc_id`, with nulls ranked lowest. If that row is itself
    duplicated, exactly one copy is kept. Null text is treated as empty, empty input produces empty
    output, and other columns are ignored.
    """
    with releasing_stashes() as checkpoint_result:
        text_ids = _assign_text_ids(docs, block_bytes)
        group_aggs = F.max("row").alias("stays"), F.sum("repeats").alias("group_size")
        with_group_stats = null_safe_join(
            text_ids, text_ids.groupBy("identity").agg(*group_aggs), ["identity"]
        )
        copy_number = F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))
        return checkpoint_result(
            with_group_stats.withColumn("repeat", copy_number).select(
                "row.key.doc_id",
                F.col("stays.key.doc_id").alias("keep_id"),
                "group_size",
                ((F.col("row") == F.col("stays")) & (F.col("repeat") == 1)).alias(
                    "kept"
                ),
                F.lower(F.hex("row.digest")).alias("text_sha256"),
                "identity",
                "row.key",
            )
        )


def _assign_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct `row` with its text id (`identity`) and occurrence count (`repeats`)."""
    blocks = _split_into_blocks(docs, block_bytes)
    # Prefilter by hash frequency so that few blocks need their bytes shuffled for an exact count.
    hot_hashes = _find_hot_values(
        blocks.select(F.xxhash64("value").alias("value"))
    ).toDF("hash")
    hot_candidates = blocks.join(
        F.broadcast(hot_hashes), F.xxhash64("value") == F.col("hash"), "semi"
    )
    levels = [
        checkpoint_to_parquet(
            _assign_value_ids(blocks, _find_hot_values(hot_candidates), level=0)
        )
    ]
    [max_width] = levels[0].agg(F.max("width")).first()
    for level in range(1, ((max_width or 1) - 1).bit_length() + 1):
        pairs = _pair_adjacent_ids(levels[-1].filter("width > 1"))
        levels.append(
            checkpoint_to_parquet(
                _assign_value_ids(pairs, _find_hot_values(pairs), level)
            )
        )
    root_ids = reduce(DataFrame.union, levels).filter("width = 1")
    return root_ids.groupBy("row", F.col("name").alias("identity")).agg(
        F.sum("repeats").alias("repeats")
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks with a `value`, a `position` and the text's block count (`width`).

    Heavily duplicated rows are salted so that no single `row` has a large `repeats` count.
    """
    docs, salt = salt_duplicates(docs.select("doc_id", "text"))
    texts = docs.select(
        row_key().alias("key"), salt, text_or_empty().cast("binary").alias("bytes")
    )
    row_struct = F.struct("key", F.unhex(F.sha2("bytes", 256)).alias("digest"), salt)
    num_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast(
        "int"
    )

    def split_bytes(text_bytes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.col("width") * block_bytes, F.lit(block_bytes))
        return F.transform(
            starts, lambda start: F.substring(text_bytes, start, block_bytes)
        )

    # Spark copies a binary column on every read, so reading it per block would take quadratic time.
    blocks = evaluate_once(F.col("bytes"), split_bytes)
    return texts.select(
        row_struct.alias("row"), num_blocks.alias("width"), "bytes"
    ).select(
        "row",
        "width",
        F.lit(1).cast("long").alias("repeats"),
        F.posexplode(blocks).alias("position", "value"),
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one `value`. A leftover id is paired with null."""
    is_left = F.col("position") % 2 == 0

    def select_id(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("name")))

    return block_ids.groupBy(
        "row",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(
        F.sum(F.when(is_left, F.col("repeats"))).alias("repeats"),
        F.struct(
            select_id(is_left).alias("left"), select_id(~is_left).alias("right")
        ).alias("value"),
    )


def _assign_value_ids(df: DataFrame, hot_values: DataFrame, level: int) -> DataFrame:
    """Replace each `value` with an id (`name`) encoding its level, hash bucket and in-bucket rank.

    To avoid skew, `hot_values` are ranked separately as bucket 0. Their rows are spread across all
    buckets and go through the sort with `value` set to null.
    """
    hot_ids = hot_values.withColumn(
        "hot_name", F.row_number().over(Window.orderBy("value"))
    )
    is_cold = F.col("hot_name").isNull()
    bucket_hash = F.when(is_cold, F.xxhash64("value")).otherwise(
        F.xxhash64("row", "position")
    )
    bucketed = df.join(F.broadcast(hot_ids), "value", "left").withColumns(
        {
            "bucket": F.pmod(bucket_hash, F.lit(_NUM_BUCKETS)) + 1,
            "value": F.when(is_cold, F.col("value")),
        }
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = F.coalesce("hot_name", F.shiftleft("bucket", _BUCKET_SHIFT) + rank)
    return bucketed.select(
        "row",
        "width",
        "position",
        "repeats",
        (value_id + (level << _LEVEL_SHIFT)).alias("name"),
    )


def _find_hot_values(df: DataFrame) -> DataFrame:
    value_counts = df.groupBy("value").count().filter(F.col("count") >= HOT_MIN_ROWS)
    return (
        value_counts.orderBy(F.desc("count"), "value")
        .limit(MAX_HOT_VALUES)
        .select("value")
    )
