"""As-of join: match each request to the latest fact at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import null_safe_join
from quotelake.operators.sequences import with_running_aggregates
from quotelake.operators.slices import slice_skewed_keys


def join_as_of(
    requests_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    request_time: str,
    fact_order: Sequence[str],
) -> DataFrame:
    """Add a `fact` struct to each request with its key's latest fact at or before `request_time`.

    `fact_order` lists the fact's time column followed by tie-breakers (highest wins). These are the
    fields of `fact`, which is null if no fact matches or the request has a null key or time.

    Requests and facts are unioned into one timeline and the latest fact is forward-filled. This
    avoids a pairwise join, so the cost is linear in the row count even if all rows share one key.
    """
    join_keys = [*keys, request_time]
    fact_events_df = facts_df.select(
        *keys,
        F.col(fact_order[0]).alias(request_time),
        F.struct(*fact_order).alias("fact")
    )
    request_events_df = requests_df.select(*join_keys, F.lit(True).alias("_asked"))
    events_df = fact_events_df.unionByName(
        request_events_df, allowMissingColumns=True
    ).dropna(subset=join_keys)

    timeline_df = events_df.groupBy(request_time, *keys, "_asked").agg(
        F.max("fact").alias("fact")
    )
    sliced_df = slice_skewed_keys(timeline_df, keys, request_time, like=events_df)
    facts_first_order = [request_time, F.asc_nulls_first("_asked")]
    filled_df = with_running_aggregates(
        sliced_df, keys, facts_first_order, fact=(F.max, F.col("fact"))
    )
    return null_safe_join(
        requests_df,
        filled_df.filter("_asked").select(*join_keys, "fact"),
        join_keys,
        "left",
    )
