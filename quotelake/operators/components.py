"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even for long chains, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import null_safe_join
from quotelake.sources.scratch import checkpoint_to_parquet


def connected_components(undirected_edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = undirected_edges_df.columns
    directed_edges_df = undirected_edges_df.filter(
        F.col(src_col) != F.col(dst_col)
    ).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = checkpoint_to_parquet(directed_edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_to_parquet(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = null_safe_join(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges_df)
    joined_df = null_safe_join(edges_df, min_neighbours_df, ["node"]).filter(
        F.col("root") != F.col("lowest")
    )
    return (
        min_neighbours_df.union(joined_df.select("root", "lowest"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
