"""Split ordered rows into slices of roughly equal size, so that no key has to fit in one task.

Both functions add a `slice` column that is non-decreasing in sort order within a key. The
operators in `sequences` process each slice separately and pass only a small summary to the next.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from quotelake.functions.times import epoch_seconds
from quotelake.operators.joins import null_safe_join
from quotelake.sources.scratch import checkpoint_to_parquet

SLICE_COLUMN = "slice"

# Using several slices per task limits the skew when two large slices hash to the same task.
SLICES_PER_TASK = 4

# At this sample size, slice sizes vary by about 5%.
SAMPLES_PER_SLICE = 400


def slice_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    like: DataFrame | None = None,
    count: int | None = None,
) -> DataFrame:
    """Split each key with more than 1/`count` of all rows into slices. Other keys get one slice.

    Boundaries are per-key quantiles of `order_col`, a non-null timestamp or number, so bursts get
    slices in proportion to their size. They come from a sample whose size depends only on `count`,
    and affect load balance but never results. If `df` is expensive to compute, pass the table it
    is derived from as `like` to sample that instead.
    """
    spark = df.sparkSession
    is_timestamp = df.schema[order_col].dataType == TimestampNTZType()
    sort_value = (
        epoch_seconds(F.col(order_col)) if is_timestamp else F.col(order_col)
    ).cast("double")
    count = count or SLICES_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    skewed_keys = _cuts(
        (df if like is None else like).select(*keys, sort_value.alias("_cut")), count
    )
    if not len(skewed_keys):
        return df.withColumn(SLICE_COLUMN, F.lit(0))

    boundaries = skewed_keys["_cuts"].combine_chunks()
    if not keys:
        slice_id = _bisect_right(
            boundaries.values, F.lit(0), F.lit(len(boundaries.values)), sort_value
        )
        return df.withColumn(SLICE_COLUMN, slice_id)
    offset_ranges = skewed_keys.select(keys).append_column(
        "_first", boundaries.offsets[:-1]
    )
    offset_ranges = spark.createDataFrame(
        offset_ranges.append_column("_end", boundaries.offsets[1:])
    )
    slice_id = _bisect_right(
        boundaries.values, F.col("_first"), F.col("_end"), sort_value
    )
    return null_safe_join(df, F.broadcast(offset_ranges), keys, "left").select(
        *df.columns,
        F.when(F.col("_first").isNull(), 0).otherwise(slice_id).alias(SLICE_COLUMN),
    )


def slice_by_sorting(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Slice by range-partitioning on `order` (group keys first). Costs a shuffle and a write."""
    return checkpoint_to_parquet(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def _cuts(sort_values_df: DataFrame, count: int) -> pa.Table:
    """Return the skewed keys with sorted boundaries in `_cuts`, at most about `count` in total."""
    keys = sort_values_df.columns[:-1]
    total_rows = sort_values_df.count()
    stride = max(1, min(total_rows // count, SAMPLES_PER_SLICE))
    sample_df = sort_values_df.sample(
        min(1.0, stride * count / max(total_rows, 1)), seed=0
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_cut")) - 1
    quantiles_df = sample_df.withColumn("_rank", rank).filter(
        f"_rank > 0 AND _rank % {stride} = 0"
    )
    boundaries_df = quantiles_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set("_cut")).alias("_cuts")
    )
    return boundaries_df.filter(F.size("_cuts") > 0).toArrow()


def _bisect_right(
    boundaries: pa.Array, start: Column, end: Column, value: Column
) -> Column:
    """Binary search from `start` to `end` for the index of the first boundary above `value`."""
    # Build the array in SQL, because creating thousands of literals one by one is slow.
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary!r}D' for boundary in boundaries.to_pylist())})"
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = (index + step <= end) & (
            F.get(boundary_array, index + step - 1) <= value
        )
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, start, advance)
