"""Split a corpus into shards of nearly equal byte size using histogram sort.

Sampled split points can be inaccurate when a few rows are very large, so exact counts are used
instead. Each pass sums the bytes below a set of probe keys, and the next pass refines only the
split points still outside tolerance. These passes read only keys and sizes; full rows are shuffled
once.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.corpus import read_documents, get_shuffle_partitions, text_or_empty
from quotelake.llm.repeats import salt_duplicates
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet

NUM_SHARDS = 40

# Bytes counted per row in addition to its text.
ROW_OVERHEAD_BYTES = 16

# Number of buckets per pass for a key range that contains an unresolved split point.
PROBES_PER_RANGE = 128

_KEY_BYTES = 16


class KeyRange(NamedTuple):
    """A histogram bucket between adjacent probe keys, with cumulative totals of preceding rows."""

    lowest: bytes
    highest: bytes
    size: int
    rows: int
    size_below: int
    rows_below: int


class SplitPoint(NamedTuple):
    """A partition's lower-bound key (None if no rows remain) and the number of preceding rows."""

    key: bytes | None
    rows_below: int


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents, in pseudorandom order, into 40 shards of nearly equal byte size."""
    return shard_documents(
        read_documents(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    order: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign each row a `shard` and a zero-based `slot` within it, keeping all other columns.

    Rows are sorted by the integer `order`, which defaults to a hash for pseudorandom ordering.
    Nulls sort first and ties are broken by a hash of id and text, so a frequent value can span
    many shards. Heavily duplicated rows are also spread out, while small groups of duplicates stay
    together. Each boundary is within `tolerance` times the shard size of its target, or else at
    the nearest row boundary. Some shards are empty if there are too few rows.

    Each shard is sorted in several partitions to keep a large cluster busy even with few shards.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    parts_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / n_shards)
    docs, salt_col = salt_duplicates(docs)
    key = _sort_key(
        F.xxhash64(text_or_empty(), "doc_id", salt_col) if order is None else order,
        salt_col,
    )
    with releasing_stashes():
        sizes = checkpoint_to_parquet(
            docs.select(key.alias("key"), row_size().alias("size"))
        )
        splits = find_split_points(
            sizes, _compute_split_targets(n_shards, parts_per_shard, tolerance)
        )

    offsets = [0] + [split.rows_below for split in splits]
    first_slots = np.array(
        [row - offsets[i - i % parts_per_shard] for i, row in enumerate(offsets)]
    )
    boundaries = [split.key for split in splits if split.key is not None]
    payload = F.struct("*").dropFields("shard", "slot", salt_col)
    keyed = docs.select(key.alias("key"), payload.alias("row"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return (
        keyed.withColumn("part", _range_index(boundaries))
        .repartitionById(n_shards * parts_per_shard, "part")
        .select(
            "row.*",
            F.floor(F.col("part") / parts_per_shard).cast("int").alias("shard"),
            (F.lit(first_slots)[F.col("part")] + rank - 1).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write Parquet partitioned by `shard`, with the rows in each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )


def row_size() -> Column:
    """Return a row's size in bytes: its text length plus a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def find_split_points(
    sizes: DataFrame, targets: Sequence[tuple[Fraction, float]]
) -> list[SplitPoint]:
    """Find a `key` split point for each (quantile, tolerance) target, weighting rows by `size`."""
    buckets = _build_histogram(sizes, [])
    if not buckets:
        return [SplitPoint(None, 0)] * len(targets)
    total_size, splits = buckets[0].size, []
    while targets:
        byte_offsets = [b.size_below for b in buckets]
        probes = set()
        unresolved = []
        for quantile, tolerance in targets:
            bucket = buckets[bisect_right(byte_offsets, quantile * total_size) - 1]
            split, error = _nearest_boundary(bucket, quantile * total_size)
            if error <= tolerance * total_size or bucket.lowest == bucket.highest:
                splits.append(split)
            else:
                unresolved.append((quantile, tolerance))
                probes.update(_generate_probes(bucket))
        if targets := unresolved:
            buckets = _build_histogram(sizes, sorted(probes))
    return sorted(splits, key=lambda split: (split.key is None, split.key or b""))


def _compute_split_targets(
    n_shards: int, parts_per_shard: int, tolerance: float
) -> list[tuple[Fraction, float]]:
    """Return a (quantile, tolerance) target for each partition boundary.

    Boundaries within a shard only balance task load, so they can use a loose tolerance.
    """
    n_parts = n_shards * parts_per_shard
    return [
        (
            Fraction(i, n_parts),
            0.2 / n_parts if i % parts_per_shard else tolerance / n_shards,
        )
        for i in range(1, n_parts)
    ]


def _build_histogram(sizes: DataFrame, probes: list[bytes]) -> list[KeyRange]:
    aggs = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    bucket_stats = (
        sizes.withColumn("range", _range_index(probes)).groupBy("range").agg(*aggs)
    )
    buckets, size_below, rows_below = [], 0, 0
    for _, min_key, max_key, size, rows in sorted(bucket_stats.collect()):
        buckets.append(
            KeyRange(bytes(min_key), bytes(max_key), size, rows, size_below, rows_below)
        )
        size_below = size_below + size
        rows_below = rows_below + rows
    return buckets


def _nearest_boundary(
    bucket: KeyRange, target: Fraction
) -> tuple[SplitPoint, Fraction]:
    start_error = target - bucket.size_below
    end_error = bucket.size_below + bucket.size - target
    if start_error <= end_error:
        return SplitPoint(bucket.lowest, bucket.rows_below), start_error
    next_key = _encode_key(int.from_bytes(bucket.highest) + 1)
    return SplitPoint(next_key, bucket.rows_below + bucket.rows), end_error


def _generate_probes(bucket: KeyRange) -> set[bytes]:
    low = int.from_bytes(bucket.lowest)
    high = int.from_bytes(bucket.highest) + 1
    steps = range(PROBES_PER_RANGE + 1)
    return {
        _encode_key(low + (high - low) * step // PROBES_PER_RANGE) for step in steps
    } - {None}


def _encode_key(number: int) -> bytes | None:
    return number.to_bytes(_KEY_BYTES) if number < 256**_KEY_BYTES else None


def _sort_key(order: Column, salt_col: str) -> Column:
    """Build a 16-byte key that sorts by `order`, then by a tie-breaking hash."""
    unsigned = F.coalesce(order.cast("long").bitwiseXOR(-(2**63)), F.lit(0))
    halves = unsigned, F.xxhash64("doc_id", text_or_empty(), salt_col)
    return F.unhex(F.concat(*(F.lpad(F.hex(half), _KEY_BYTES, "0") for half in halves)))


def _range_index(boundaries: list[bytes]) -> Column:
    """Return a row's range index: the number of sorted boundaries at or below its `key`."""
    if not boundaries:
        return F.lit(0)
    boundary_array = np.array(boundaries, f"S{_KEY_BYTES}")

    @F.arrow_udf("int")
    def search(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False).astype(boundary_array.dtype)
        return pa.array(boundary_array.searchsorted(values, "right"), pa.int32())

    return search("key")
