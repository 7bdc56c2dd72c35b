"""Window functions for keys that are too large for one task.

A standard window puts all rows of a key in one task. These operators require a `slice` column (see
`slices`), partition their windows by key and slice, and exchange at most two rows per slice to
handle slice boundaries. The results match those of the standard window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.slices import SLICE_COLUMN
from quotelake.sources.scratch import checkpoint_to_parquet

# An aggregate function that can merge its own partial results (e.g. sum, min, max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add cumulative aggregates per key, up to and including the current row.

    For example, `peak=(F.max, F.col("price"))` adds the running maximum price as `peak`.
    """
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
        .withColumn("_carried", F.lit(True))
    )

    # Seed each slice with an extra first row holding the aggregate of all preceding slices.
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(F.desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(F.col("_carried").isNull())
        .drop("_carried")
    )


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next` structs with `value_cols` from the key's adjacent rows, or null.

    `time_col` must be unique within a key.
    """
    value_struct = F.struct(*value_cols)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
    df = df.withColumns(
        {
            "previous": F.lag(value_struct).over(slice_window),
            "next": F.lead(value_struct).over(slice_window),
        }
    )

    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    boundary_df = df.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value_struct).over(key_window)),
            "next": F.coalesce("next", F.lead(value_struct).over(key_window)),
        }
    )
    return df.filter(~is_boundary).unionByName(boundary_df)


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    min_length: int = 1,
) -> DataFrame:
    """Find runs of at least `min_length` consecutive rows per key with equal non-null `value_col`.

    Returns the keys, the value, `first_ts`, `last_ts`, `length` in rows, `is_last` (whether it is
    the key's final run) and the starting `slice`. `time_col` must be unique within a key.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
    partial_runs_df = (
        df.withColumn(
            "_starts", ~F.col(value_col).eqNullSafe(F.lag(value_col).over(slice_window))
        )
        .withColumn("_closes", F.lead(time_col).over(slice_window).isNull())
        .withColumn("_piece", F.count_if("_starts").over(slice_window))
        .groupBy(*keys, SLICE_COLUMN, "_piece", value_col)
        .agg(
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            F.count("*").alias("length"),
            F.max("_closes").alias("_closes"),
        )
    )

    is_first_in_slice = F.col("_piece") == 1
    is_boundary = is_first_in_slice | F.col("_closes")
    meets_min_length = F.col("length") >= min_length
    partial_runs_df = checkpoint_to_parquet(
        partial_runs_df.filter(is_boundary | meets_min_length)
    )

    key_window = Window.partitionBy(*keys).orderBy("first_ts")
    is_continuation = is_first_in_slice & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(key_window)
    )
    merged_runs_df = (
        partial_runs_df.filter(is_boundary)
        .withColumns(
            {
                "_starts": ~is_continuation,
                "is_last": F.lead("first_ts").over(key_window).isNull(),
            }
        )
        .withColumn("_run", F.count_if("_starts").over(key_window))
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("length").alias("length"),
            F.max("is_last").alias("is_last"),
            F.min(SLICE_COLUMN).alias(SLICE_COLUMN),
        )
        .drop("_run")
    )
    interior_runs_df = partial_runs_df.filter(~is_boundary).withColumn(
        "is_last", F.lit(False)
    )
    return merged_runs_df.filter(meets_min_length).unionByName(
        interior_runs_df.select(*merged_runs_df.columns)
    )
