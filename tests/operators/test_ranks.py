"""Compare distributed ranks and percentiles with sort-based reference results."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators.ranks import (
    integer_percentiles,
    with_descending_rank,
    with_row_number,
)
from quotelake.operators.slices import SLICE_COLUMN
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows


def make_skewed_df_with_ties(spark):
    id_col = F.col("id")
    return spark.range(600).select(
        id_col,
        F.when(id_col < 500, "hot").when(id_col < 550, "rare").alias("key"),
        F.when(id_col % 2 == 0, 7).otherwise(id_col % 13).alias("value"),
    )


def test_row_numbers_match_window_when_group_spans_many_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df_with_ties(spark)
    order = [F.desc("value"), "id"]
    numbered_df = with_row_number(df, ["key"], order, "number")
    expected_row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    assert_same_rows(
        numbered_df.drop(SLICE_COLUMN), df.withColumn("number", expected_row_number)
    )
    assert numbered_df.filter("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 4


def test_ties_share_a_rank_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df_with_ties(spark)
    expected_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    ranked_df = with_descending_rank(df, ["key"], "value", "id", "rank")
    assert_same_rows(ranked_df, df.withColumn("rank", expected_rank))


def test_percentiles_use_nearest_rank_method(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randrange(-(2**31), 2**31) for _ in range(200)],
        None: [rng.randrange(5) for _ in range(20)],
        "single": [3],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in (*values, None)
    ]
    schema = {"key": "string", "value": "int"}
    histogram_df = make_dataframe(spark, schema, rows).groupBy(*schema).count()
    percentiles = {"p50": 50, "p95": 95}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        integer_percentiles(histogram_df, ["key"], "value", "count", percentiles),
        expected,
    )
