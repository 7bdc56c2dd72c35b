"""Exact row numbers, ranks and percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import null_safe_join
from quotelake.operators.sequences import with_running_aggregates
from quotelake.operators.slices import SLICE_COLUMN, slice_by_sorting


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, plus the `slice` column. `order` must have no ties."""
    sliced_df = slice_by_sorting(df, [*keys, *order])
    return with_running_aggregates(
        sliced_df, keys, order, **{output_col: (F.sum, F.lit(1))}
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending `value_col`. Ties share a rank and leave a gap.

    `id_col` must be unique within a group. It allows a large set of ties to span many tasks.
    """
    order = [F.desc(value_col), id_col]
    numbered_df = with_row_number(df, keys, order, "_number")
    # The running minimum holds the current value and the first row number among its ties.
    ranked_df = with_running_aggregates(
        numbered_df, keys, order, _tie=(F.min, F.struct(value_col, "_number"))
    )
    return ranked_df.select(*df.columns, F.col("_tie._number").alias(output_col))


def integer_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles of a 32-bit integer column per group, ignoring nulls.

    `histogram_df` has one row per group and value, so a slice has at most 65,536 rows per group.
    """
    histogram_df = histogram_df.filter(F.col(value_col).isNotNull())
    sliced_df = histogram_df.withColumn(SLICE_COLUMN, F.shiftright(value_col, 16))
    cumulative_df = with_running_aggregates(
        sliced_df, keys, [value_col], _reached=(F.sum, F.col(count_col))
    )
    group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum(count_col).alias("_size"))

    def build_percentile_expr(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("_reached") >= percent * F.col("_size"), F.col(value_col)
            )
        )

    return (
        null_safe_join(cumulative_df, group_sizes_df, keys)
        .groupBy(*keys)
        .agg(
            *(
                build_percentile_expr(percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
