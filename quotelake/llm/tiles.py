"""Verify similarity candidates in groups of any size by splitting them into bounded-size tiles.

A small group fits in one tile. A large group is hash-partitioned into blocks with two independent
seeds, which connects a dense cluster at linear cost. Nodes still outside the group's largest
component are then compared with the other members in block pairs, so no candidate is missed.

Pages generated from the same template would make that last step quadratic, because they are
candidates without being similar. They are pruned first using an exact bound: a shingle that occurs
in only one component cannot contribute to a match with another component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    Arrays,
    Batches,
    iter_groups,
    map_batches,
    split_batches,
)
from quotelake.llm.corpus import get_shuffle_partitions
from quotelake.llm.minhash import MinHasher
from quotelake.operators.components import connected_components
from quotelake.operators.joins import null_safe_join
from quotelake.sources.scratch import checkpoint_to_parquet

# Limits on the average number of sets and shingles per block. A tile holds one or two blocks.
SETS_PER_BLOCK = 64
SHINGLES_PER_BLOCK = 1 << 19

# Pairing blocks replicates each set once per block, so past this count grow the blocks instead.
_SMALL_GROUP_MAX_BLOCKS = 12
_MAX_GROWTH = 32

_EDGE_BATCH_SIZE = 100_000


def cluster_similar_sets(
    members: DataFrame,
    sets: DataFrame,
    hasher: MinHasher,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Map each `node` to the `root` of its connected component of similar sets.

    `members` maps each `hub` to the nodes in its candidate group. `sets` holds each node's
    `n_shingles` and its sorted `shingles` as bytes. Roots and isolated nodes have no output row.
    """
    members = members.join(sets.select("node", "n_shingles"), "node")
    block_counts = members.groupBy("hub").agg(
        _num_blocks(F.lit(True), block_sets).alias("blocks")
    )
    members = checkpoint_to_parquet(null_safe_join(members, block_counts, ["hub"]))
    roots = connected_components(_verify(_build_initial_tiles(members), sets, hasher))

    unresolved = checkpoint_to_parquet(
        _find_unresolved_groups(members.filter("blocks > 1"), roots)
    )
    if unresolved.isEmpty():
        return roots
    pruned = checkpoint_to_parquet(
        _prune_candidates(
            unresolved, _count_exclusive_shingles(unresolved, sets), hasher
        )
    )
    edges = checkpoint_to_parquet(
        _verify(_build_remaining_tiles(pruned, block_sets), sets, hasher)
    )
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _num_blocks(condition: Column, block_sets: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by rows matching `condition`."""
    by_sets = F.count_if(condition) / block_sets
    by_shingles = F.sum(F.when(condition, F.col("n_shingles"))) / SHINGLES_PER_BLOCK
    return F.least(F.ceil(F.greatest(by_sets, by_shingles)), F.count_if(condition))


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small group, and hash each node into two blocks of its first large group."""
    small_group_tiles = members.filter("blocks = 1").select(
        F.xxhash64("hub").alias("tile"), "node"
    )
    first_large_group = members.filter("blocks > 1").groupBy("node")
    first_large_group = first_large_group.agg(
        F.min("hub").alias("hub"), F.min_by("blocks", "hub").alias("of")
    )
    seeds = F.lit(0), F.lit(1)
    tile_ids = (
        F.xxhash64("hub", seed, F.pmod(F.xxhash64("node", seed), "of"))
        for seed in seeds
    )
    large_group_tiles = first_large_group.select(F.explode(F.array(*tile_ids)), "node")
    return small_group_tiles.union(large_group_tiles).withColumns(
        dict.fromkeys(("label", "side"), F.col("node"))
    )


def _find_unresolved_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of groups with multiple components; `is_outside` flags those not in the largest."""
    labelled = members.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    component_sizes = labelled.groupBy("hub", "label").count()
    largest_label = F.max(F.struct("count", "label"))["label"].alias("largest")
    unresolved = (
        component_sizes.groupBy("hub")
        .agg(largest_label, F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    is_outside = (F.col("label") != F.col("largest")).alias("is_outside")
    joined = null_safe_join(labelled, unresolved, ["hub"])
    return joined.select("hub", "node", "label", "n_shingles", is_outside)


def _count_exclusive_shingles(unresolved: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each outside node's shingles that occur in no other component, omitting nodes with none."""

    def list_owners(batches: Batches) -> Iterator[Arrays]:
        return map(_list_shingle_owners, split_batches(batches, "shingles"))

    nodes = unresolved.groupBy("node", "label").agg(
        F.max("is_outside").alias("is_outside")
    )
    schema = dict.fromkeys(
        ("shingle", "least_label", "greatest_label", "node"), "bigint"
    )
    owners = checkpoint_to_parquet(
        map_batches(sets.join(nodes, "node"), list_owners, schema)
    )
    is_exclusive = (F.min("least_label") == F.max("greatest_label")).alias("in_one")
    exclusive_shingles = owners.groupBy("shingle").agg(is_exclusive).filter("in_one")
    return (
        null_safe_join(owners.dropna(), exclusive_shingles, ["shingle"], "semi")
        .groupBy("node")
        .count()
    )


def _list_shingle_owners(batch: pa.RecordBatch) -> Arrays:
    """Return the minimum and maximum component label of each shingle in the batch.

    A shingle that may still be exclusive to one component gets a row per outside node containing
    it. Every shingle gets at least one row, and `node` is null on all other rows.
    """
    sets = _decode_shingle_sets(batch["shingles"])
    row_indices = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles, row_indices = shingles[order], row_indices[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    min_labels, max_labels = (
        ufunc.reduceat(batch["label"].to_numpy()[row_indices], np.flatnonzero(is_first))
        for ufunc in (np.minimum, np.maximum)
    )
    shingle_indices = np.cumsum(is_first) - 1
    is_outside = batch["is_outside"].to_numpy(zero_copy_only=False)
    emit_node = (min_labels == max_labels)[shingle_indices] & is_outside[row_indices]
    emit_row = is_first | emit_node
    return {
        "shingle": shingles[emit_row].view(np.int64),
        "least_label": min_labels[shingle_indices[emit_row]],
        "greatest_label": max_labels[shingle_indices[emit_row]],
        "node": pa.array(
            batch["node"].to_numpy()[row_indices[emit_row]], mask=~emit_node[emit_row]
        ),
    }


def _prune_candidates(
    unresolved: DataFrame, exclusive_counts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the members that may still gain an edge, with an `is_far` flag.

    A far node is an outside node that shares too few shingles to match any set at least as large
    as its own. Two far nodes therefore never match, and a far node that cannot match the smallest
    non-far member of its group is dropped, as it cannot match any of them.
    """
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))

    def may_match(other_size_col: str) -> Column:
        min_union_size = F.col("n_shingles") + F.greatest(
            F.col(other_size_col) - max_overlap, F.lit(0)
        )
        return hasher.reaches_threshold(max_overlap, min_union_size)

    is_far = F.col("is_outside") & ~may_match("n_shingles")
    members = unresolved.join(exclusive_counts, "node", "left").withColumn(
        "is_far", is_far
    )
    min_sizes = (
        members.filter("NOT is_far")
        .groupBy("hub")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    return null_safe_join(members, min_sizes, ["hub"]).filter(
        ~F.col("is_far") | may_match("smallest")
    )


def _build_remaining_tiles(members: DataFrame, block_sets: int) -> DataFrame:
    """Build a tile for each pair of blocks, skipping far-far and inside-inside pairs.

    Inside members belong to the largest component. Near members are outside it but not far.
    """

    def count_blocks(condition: Column) -> Column:
        capped_count = F.least(
            _num_blocks(condition, block_sets), F.lit(_SMALL_GROUP_MAX_BLOCKS)
        )
        return F.greatest(
            capped_count, _num_blocks(condition, _MAX_GROWTH * block_sets)
        )

    is_far = F.col("is_far")
    is_inside = ~F.col("is_outside")
    block_counts = members.groupBy("hub").agg(
        count_blocks(is_far).alias("far"),
        count_blocks(~is_far & ~is_inside).alias("near"),
        count_blocks(is_inside).alias("inside"),
    )
    n_far = F.col("far")
    n_near = F.col("near")
    n_inside = F.col("inside")
    node_hash = F.xxhash64("node")
    block = F.when(is_far, F.pmod(node_hash, n_far)).when(
        is_inside, n_far + n_near + F.pmod(node_hash, n_inside)
    )
    first_paired_block = F.when(is_far, n_far).otherwise(0)
    last_paired_block = n_far + n_near + F.when(is_inside, 0).otherwise(n_inside) - 1
    paired = (
        null_safe_join(members, block_counts.filter(n_far + n_near > 0), ["hub"])
        .withColumn("block", block.otherwise(n_far + F.pmod(node_hash, n_near)))
        .withColumn(
            "other", F.explode(F.sequence(first_paired_block, last_paired_block))
        )
    )
    tile = F.xxhash64("hub", F.least("block", "other"), F.greatest("block", "other"))
    side = F.expr("if(block = other, node, block)")
    return paired.select(tile.alias("tile"), "node", "label", side.alias("side"))


def _verify(tiles: DataFrame, sets: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return edges between the labels of similar sets. Each tile yields fewer edges than it has rows."""

    def verify_partition(batches: Batches) -> Iterator[Arrays]:
        edges = {"node": [], "root": []}
        for _, tile_batches in iter_groups(batches, "tile"):
            tile = pa.Table.from_batches(tile_batches)
            labels = tile["label"].to_numpy()
            sides = tile["side"].to_numpy()
            merged = hasher.merge_labels(
                _decode_shingle_sets(tile["shingles"]), labels, sides
            )
            label_updates = dict(
                zip(
                    labels[labels != merged].tolist(), merged[labels != merged].tolist()
                )
            )
            edges["node"] += label_updates.keys()
            edges["root"] += label_updates.values()
            if len(edges["node"]) >= _EDGE_BATCH_SIZE:
                yield edges
                edges = {"node": [], "root": []}
        yield edges

    # Use a fixed partition count, because a tile costs far more to process than its size suggests.
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    with_shingles = null_safe_join(
        tiles.hint("merge"), sets.select("node", "shingles"), ["node"]
    )
    sorted_tiles = with_shingles.repartition(
        num_partitions, "tile"
    ).sortWithinPartitions("tile", "side", "node")
    return map_batches(
        sorted_tiles, verify_partition, {"node": "bigint", "root": "bigint"}
    )


def _decode_shingle_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.frombuffer(encoded, np.uint64)
        for encoded in column.to_numpy(zero_copy_only=False)
    ]
