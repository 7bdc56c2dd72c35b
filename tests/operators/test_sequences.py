"""Test that sliced window operators match standard window functions for any slice count."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators.sequences import (
    find_constant_runs,
    with_lag_and_lead,
    with_running_aggregates,
)
from quotelake.operators.slices import SLICE_COLUMN, slice_skewed_keys
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows


def plain():
    return Window.partitionBy("key").orderBy("time")


def series() -> list[dict]:
    """Build rows with hot, null and single-row keys. Values repeat in runs of varying length."""
    rng = random.Random(1)
    keys = [*rng.choices(["hot", "rare", None], weights=[8, 1, 1], k=400), "alone"]
    return [
        {
            "key": key,
            "time": time,
            "value": 5 if 100 < time < 250 else rng.choice([1, 1, 2, 9]),
        }
        for time, key in enumerate(keys)
    ]


@pytest.fixture(params=[1, 7, 500], ids="{} slices".format)
def sliced(spark, request):
    df = make_dataframe(
        spark, {"key": "string", "time": "bigint", "value": "bigint"}, series()
    )
    return slice_skewed_keys(df, ["key"], "time", count=request.param)


def test_running_aggregates_match_standard_window(sliced):
    value = F.col("value")
    actual = with_running_aggregates(
        sliced, ["key"], ["time"], total=(F.sum, value), low=(F.min, value)
    )
    expected = sliced.select(
        "*", F.sum(value).over(plain()), F.min(value).over(plain())
    )
    assert_same_rows(actual, expected)


def test_lag_and_lead_match_standard_window(sliced):
    actual = with_lag_and_lead(sliced, ["key"], "time", ["value"])
    assert_same_rows(
        actual.select("time", F.col("previous.value").alias("before"), "next.value"),
        sliced.select(
            "time", F.lag("value").over(plain()), F.lead("value").over(plain())
        ),
    )


@pytest.mark.parametrize("min_length", [1, 3])
def test_constant_runs_match_itertools_groupby(sliced, min_length):
    expected = []
    for key in {row["key"] for row in series()}:
        key_rows = [row for row in series() if row["key"] == key]
        for value, run in groupby(key_rows, lambda row: row["value"]):
            times = [row["time"] for row in run]
            is_last = times[-1] == key_rows[-1]["time"]
            if len(times) >= min_length:
                expected.append((key, value, times[0], times[-1], len(times), is_last))
    runs_df = find_constant_runs(sliced, ["key"], "time", "value", min_length)
    assert_same_rows(runs_df.drop(SLICE_COLUMN), expected)


def test_slices_stay_balanced_with_skewed_timestamps(spark):
    id_col = F.col("id")
    df = spark.range(20_000).select(
        F.when(id_col < 100, -1e6 * id_col).otherwise(id_col)
    )
    sizes_df = (
        slice_skewed_keys(df.toDF("time"), [], "time", count=20)
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 1.25 * 20_000 / 20


def test_slices_only_hot_keys_using_per_key_quantiles(spark):
    key = F.expr(
        "CASE WHEN id < 30000 THEN -1 WHEN id >= 60000 THEN id % 100 END"
    ).alias("key")
    df = spark.range(100_000).select(key, F.col("id").alias("time"))
    sizes_df = (
        slice_skewed_keys(df, ["key"], "time", count=20)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert sizes_df.filter("key >= 0").count() == 100
    assert sizes_df.agg(F.max("count")).first()[0] < 1.25 * 100_000 / 20
