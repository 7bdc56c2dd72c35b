"""Test joins, merges and per-key row selection for correctness and skew handling."""

import random

import pytest
from pyspark.sql import functions as F

from quotelake.operators import groups
from quotelake.operators.as_of import join_as_of
from quotelake.operators.joins import null_safe_join
from quotelake.operators.merge import delete_and_insert, upsert
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, get_physical_plan


def pairs(spark, *rows):
    schema = {"key": "string", "value": "int"}
    return make_dataframe(spark, schema, (dict(zip(schema, row)) for row in rows))


def test_null_safe_join_matches_null_keys(spark):
    labels_df = pairs(spark, (None, 7)).toDF("key", "label")
    joined_df = null_safe_join(
        pairs(spark, (None, 1), ("a", 2)), labels_df, ["key"], "left"
    )
    assert_same_rows(joined_df, [(None, 1, 7), ("a", 2, None)])


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(40_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(4000))
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_max_row_per_key_returns_full_row_and_ranks_nulls_lowest(spark):
    df = pairs(spark, ("a", None), ("a", -1), ("b", None), (None, 1), (None, 2))
    max_df = groups.max_row_per_key(df, ["key"], ["value"], F.count("*").alias("rows"))
    assert_same_rows(max_df, [("a", -1, 2), ("b", None, 1), (None, 2, 2)])
    assert "partial_max" in get_physical_plan(max_df)


@pytest.mark.parametrize(
    ("buckets", "older_rows"), [(groups.KEY_BUCKETS, []), (1, [("a", 5)])]
)
def test_prefilter_keeps_latest_records_despite_bucket_collisions(
    spark, monkeypatch, buckets, older_rows
):
    monkeypatch.setattr(groups, "KEY_BUCKETS", buckets)
    latest_rows = [("a", 9), ("a", 9), ("b", 4), (None, 7)]
    df = pairs(spark, *latest_rows, ("a", 5), ("b", 3), (None, 1))
    assert_same_rows(
        groups.prefilter_latest_records(df, "key", "value"), latest_rows + older_rows
    )


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = groups.top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_upsert_updates_all_matches_and_is_idempotent(spark):
    target_df = pairs(spark, ("twice", 1), ("twice", 2), ("kept", 3), ("cleared", 4))
    source_df = pairs(spark, ("twice", 5), ("cleared", None), ("new", 6))
    expected = [("twice", 5), ("twice", 5), ("kept", 3), ("cleared", None), ("new", 6)]
    merged_df = upsert(target_df, source_df, ["key"])
    assert_same_rows(merged_df, expected)
    assert_same_rows(upsert(merged_df, source_df, ["key"]), expected)


def test_upsert_preserves_columns_missing_from_source(spark):
    target_df = pairs(spark, ("a", 1)).withColumn("detail", F.lit("stored"))
    merged_df = upsert(target_df, pairs(spark, ("a", 2), ("b", 3)), ["key"])
    assert_same_rows(merged_df, [("a", 2, "stored"), ("b", 3, None)])


def test_delete_and_insert_replaces_all_rows_for_key(spark):
    target_df = pairs(spark, ("a", 1), ("a", 2), ("b", 3))
    replacement_df = pairs(spark, ("a", 9))
    actual = delete_and_insert(target_df, replacement_df.select("key"), replacement_df)
    assert_same_rows(actual, [("a", 9), ("b", 3)])


def test_as_of_join_matches_linear_search(spark):
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["rare", None]
    facts = [
        {"key": rng.choice(keys), "time": rng.randrange(20, 80), "value": value}
        for value in range(200)
    ]
    requests = [
        {
            "key": rng.choice([*keys, "unknown"]),
            "asked": rng.choice([None, *range(100)]),
        }
        for _ in range(300)
    ]

    def find_latest_fact(key, asked):
        if key is None or asked is None:
            return None, None
        candidates = [
            (f["time"], f["value"])
            for f in facts
            if f["key"] == key and f["time"] <= asked
        ]
        return max(candidates, default=(None, None))

    joined_df = join_as_of(
        make_dataframe(spark, {"key": "string", "asked": "int"}, requests),
        make_dataframe(spark, {"key": "string", "time": "int", "value": "int"}, facts),
        keys=["key"],
        request_time="asked",
        fact_order=["time", "value"],
    )
    expected = [
        (*request.values(), *find_latest_fact(**request)) for request in requests
    ]
    assert_same_rows(joined_df.select("key", "asked", "fact.*"), expected)
