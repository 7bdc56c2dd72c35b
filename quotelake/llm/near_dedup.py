"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Document pairs are never materialized as rows. Documents with identical shingle sets are first
deduplicated to one node. Each LSH bucket is then keyed by its minimum node id, and buckets with the
same key form a candidate group, so every candidate pair falls within a group. Tasks verify the
groups as described in `tiles` and emit only the edges needed to connect each component.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import Arrays, map_texts
from quotelake.llm.corpus import (
    select_id_and_text,
    read_documents,
    row_key,
    select_rows_by_key,
    text_or_empty,
)
from quotelake.llm.minhash import MinHasher, iter_shingle_sets
from quotelake.llm.tiles import SETS_PER_BLOCK, cluster_similar_sets
from quotelake.operators.joins import null_safe_join
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
MISS_PROBABILITY = 1e-5


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component at a similarity threshold of 0.85."""
    components = find_near_duplicates(read_documents(spark, data_dir), threshold=0.85)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return components.select("doc_id", "n_shingles", "component_id", is_canonical)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, with all its columns."""
    return select_rows_by_key(
        docs, find_near_duplicates(docs, threshold).filter("is_first")
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `is_first` and `key` for each input row.

    Texts are connected if the Jaccard similarity of their shingles is at least `threshold`.
    `component_id` is the smallest id in the connected component, and `is_first` marks the row with
    that id. Null ids sort last, different texts with the same id are separate rows ordered by hash,
    and duplicate rows get the same result. A null text, or one with no words, matches nothing.
    Empty input gives empty output, and other columns are ignored.
    """
    hasher = MinHasher(threshold, miss_probability)
    with releasing_stashes() as retain:
        sketches = checkpoint_to_parquet(_compute_sketches(docs, hasher, shingle_words))
        nodes = checkpoint_to_parquet(_deduplicate_shingle_sets(sketches))
        group_members = checkpoint_to_parquet(
            _build_candidate_groups(sketches.join(nodes, "node", "semi"))
        )
        candidates = checkpoint_to_parquet(
            nodes.join(group_members.select("node").distinct(), "node", "semi")
        )
        shingle_sets = checkpoint_to_parquet(
            _shingle_candidates(docs, candidates, shingle_words)
        )
        roots = cluster_similar_sets(group_members, shingle_sets, hasher, block_sets)
        return retain(_assign_component_ids(sketches, nodes, roots))


def _compute_sketches(docs: DataFrame, hasher: MinHasher, width: int) -> DataFrame:
    """Compute each row's `key`, unique `node` id, and shingle set size, `digest` and `bands`."""

    def sketch_batch(texts: pa.Array) -> Arrays:
        shingle_sets = list(iter_shingle_sets(texts, width))
        return {
            "n_shingles": [*map(len, shingle_sets)],
            "digest": [*map(xxhash.xxh3_128_digest, shingle_sets)],
            "bands": list(
                hasher.band_keys(np.stack([*map(hasher.signature, shingle_sets)]))
            ),
        }

    schema = {"n_shingles": "bigint", "digest": "binary", "bands": "array<bigint>"}
    sketches = map_texts(
        docs.select(row_key().alias("key"), text_or_empty()), sketch_batch, schema
    )
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its canonical row as `first`."""
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    aggregations = F.min("node").alias("node"), F.min(sort_key).alias("first")
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(*aggregations)
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each node with the minimum node id (`hub`) of each of its non-singleton LSH buckets."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_bounds = buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    shared_buckets = bucket_bounds.filter("hub < last").drop("last")
    return (
        null_safe_join(buckets, shared_buckets, ["bucket"])
        .select("hub", "node")
        .distinct()
    )


def _shingle_candidates(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute the candidates' shingles. Storing every set would take more space than the corpus."""

    def shingle_batch(texts: pa.Array) -> Arrays:
        return {
            "shingles": [
                shingles.tobytes() for shingles in iter_shingle_sets(texts, width)
            ]
        }

    keys = candidates.select("first.key", "node", "n_shingles")
    texts = select_rows_by_key(select_id_and_text(docs), keys).select(
        row_key().alias("key"), "text"
    )
    return map_texts(
        texts.join(keys, "key").drop("key"), shingle_batch, {"shingles": "binary"}
    )


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    canonical_by_root = node_roots.groupBy("root").agg(
        F.min("first")["key"].alias("first")
    )
    canonical_by_digest = null_safe_join(
        node_roots.select("digest", "root"), canonical_by_root, ["root"]
    )
    canonical_key = F.coalesce("first", "key")
    return null_safe_join(
        sketches.drop("bands"), canonical_by_digest, ["digest"], "left"
    ).select(
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("is_first"),
        "key",
    )
