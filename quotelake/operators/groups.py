"""Select the top rows of each group, reducing rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Caps the (bucket, time) pairs broadcast by `prefilter_latest_records`, for any key cardinality.
KEY_BUCKETS = 2**20


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the maximum row by `order` for each key, plus any aggregates over the whole group.

    Nulls sort lowest, strings compare by code point and a null key forms its own group. Remaining
    ties are broken by the other columns, so the result never depends on row order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    grouped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_best"), *agg_exprs
    )
    return grouped_df.select(
        *(
            name if name in keys else F.col("_best")[name].alias(name)
            for name in df.columns
        ),
        *grouped_df.columns[len(keys) + 1 :],
    )


def prefilter_latest_records(
    df: DataFrame, key: str, time: str, times: DataFrame | None = None
) -> DataFrame:
    """Drop most rows that are older than the latest record for their key. `time` must be non-null.

    `max_row_per_key` sorts its entire input, which costs several times more than finding the latest
    timestamps first. Keys that hash to the same bucket use the minimum of their latest timestamps
    as the cutoff, so a latest record is never dropped. `df` is read twice unless `times` provides a
    summary of it that includes each key's latest timestamp.
    """
    bucket = F.pmod(F.xxhash64(key), KEY_BUCKETS)
    latest_times_df = (
        (df if times is None else times).groupBy(key).agg(F.max(time).alias("_newest"))
    )
    cutoffs_df = latest_times_df.groupBy(bucket.alias("_bucket")).agg(
        F.min("_newest").alias("_newest")
    )
    is_recent = (bucket == F.col("_bucket")) & (F.col(time) >= F.col("_newest"))
    return df.join(F.broadcast(cutoffs_df), is_recent, "left_semi")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `place`.

    Spark applies limits of up to 1,000 before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)
