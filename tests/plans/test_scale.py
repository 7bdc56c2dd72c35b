"""Tests for plan properties that only matter at scale: pruning, pushdown, shuffle reuse and skew."""

import re

import pytest
from pyspark.sql import functions as F

from quotelake.operators.calendars import filter_to_matching_days
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.plans.gold.as_of import coins_as_of, quote_as_of_lookups
from quotelake.plans.market.daily import daily_candles
from quotelake.plans.market.intraday import max_drawdown, time_weighted_price
from quotelake.plans.market.prices import build_price_series
from quotelake.plans.quality.suspects import price_spike_quotes
from quotelake.sources.inputs import read_quotes
from tests.builders import at, quote, quotes
from tests.comparison import get_physical_plan


@pytest.fixture
def data_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


def test_price_query_prunes_columns_and_pushes_down_filter(spark, data_dir):
    plan = get_physical_plan(daily_candles(spark, data_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert scanned_columns == [
        "coin_id",
        "current_price",
        "page_number",
        "ingestion_ts",
    ]
    assert "GreaterThan(current_price,0.0)" in plan


def test_timestamp_filters_are_pushed_down(spark, data_dir):
    assert "LessThanOrEqual(ingestion_ts," in get_physical_plan(
        coins_as_of(spark, data_dir)
    )
    staged_df = quotes(spark, quote("a", at(0)))
    same_day_df = filter_to_matching_days(
        read_quotes(spark, data_dir), staged_df, "ingestion_ts"
    )
    assert "GreaterThanOrEqual(ingestion_ts," in get_physical_plan(same_day_df)


@pytest.mark.parametrize(
    "query",
    [price_spike_quotes, time_weighted_price, max_drawdown, quote_as_of_lookups],
)
def test_slice_boundaries_reuse_shuffle_exchange(spark, data_dir, query):
    result_df = query(spark, data_dir)
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_skewed_coin_with_one_second_burst_is_sliced_evenly(spark):
    burst = [quote("hot", at(1, microseconds=100 * index)) for index in range(5000)]
    history_df = quotes(spark, *burst, *(quote("rare", at(day)) for day in range(100)))
    max_size_df = (
        build_price_series(history_df)
        .groupBy("coin_id", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
    )
    assert max_size_df.first()[0] < len(burst) / 20


def test_slice_boundary_rows_are_under_ten_percent_at_200_partitions(
    spark, sample_tables, configure
):
    configure("spark.sql.shuffle.partitions", "200")
    series_df = build_price_series(read_quotes(spark, str(sample_tables / "sf0.1")))
    sizes_df = series_df.groupBy("coin_id", SLICE_COLUMN).count()
    boundary_count, total_count = sizes_df.agg(
        F.sum(F.least("count", F.lit(2))), F.sum("count")
    ).first()
    assert boundary_count < total_count / 10
