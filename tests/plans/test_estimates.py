"""Tests for sketches and sampling against exact results, using generated and edge-case rows."""

import math
import random
from collections import Counter, defaultdict

import pytest

from quotelake.plans.coins.sample import dev_coin_sample, write_sample
from quotelake.plans.market.estimates import (
    QUANTILES,
    approx_distinct_coins,
    approx_volume_quantiles,
)
from tests.builders import at, quote, quotes, write_history
from tests.odd_rows import HISTORY


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate enough distinct coins that the sketches are no longer exact."""
    rng = random.Random(7)
    generated = [
        quote(
            f"coin-{1000 * day + rng.randrange(8000)}",
            at(day),
            total_volume=rng.choice([0.0, 1.0, 1.0, 1.0]) * rng.lognormvariate(10, 3),
            source=rng.choice(["markets_top", None]),
        )
        for day in (0, 1, 2, 6, 7, 9, 17)
        for _ in range(6000)
    ]
    return [*generated, *HISTORY]


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory) -> str:
    return write_history(tmp_path_factory.mktemp("tables"), rows)


def test_approx_distinct_counts_are_within_five_percent(spark, rows, data_dir):
    coin_ids_by_day = defaultdict(list)
    for row in rows:
        coin_ids_by_day[row["ingestion_ts"].date()].append(row["coin_id"])

    estimates = approx_distinct_coins(spark, data_dir).collect()
    assert sorted(row.ingestion_date for row in estimates) == sorted(coin_ids_by_day)
    for day, row_count, *counts in estimates:
        assert row_count == len(coin_ids_by_day[day])
        for estimate, window_days in zip(counts, (1, 7, math.inf), strict=True):
            days = [
                other
                for other in coin_ids_by_day
                if 0 <= (day - other).days < window_days
            ]
            exact = len(
                {coin_id for other in days for coin_id in coin_ids_by_day[other]}
                - {None}
            )
            assert estimate == pytest.approx(exact, rel=0.05)


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, rows, data_dir
):
    groups = defaultdict(list)
    for row in rows:
        if row["total_volume"] is not None and 0 <= row["total_volume"] < math.inf:
            groups[row["ingestion_ts"].date(), row["source"]].append(
                row["total_volume"]
            )

    estimates = approx_volume_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        volumes = sorted(groups[row.ingestion_date, row.source])
        assert row.n == len(volumes) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = (
                rank for rank, volume in enumerate(volumes, 1) if volume == row[name]
            )
            assert any(
                abs(rank - quantile * row.n) <= 0.01 * row.n + 1 for rank in ranks
            )


def test_sample_contains_all_rows_for_ten_percent_of_coins(spark, lake, rows, data_dir):
    row_counts = Counter(row["coin_id"] for row in rows if row["coin_id"] is not None)
    report = dev_coin_sample(spark, data_dir).collect()
    sampled_ids = {row.coin_id for row in report if row.sampled}
    assert {row.coin_id: row.row_count for row in report} == row_counts
    assert all(row.sample_rows == row.row_count * row.sampled for row in report)
    assert abs(len(sampled_ids) - len(row_counts) / 10) <= 1.2 * math.sqrt(
        len(row_counts)
    )

    subset_ids = sorted(row_counts)[:500]
    subset_sample = write_sample(
        lake, quotes(spark, *(quote(coin_id, at(50)) for coin_id in subset_ids))
    )
    assert {
        row.coin_id for row in subset_sample.read().collect()
    } == sampled_ids.intersection(subset_ids)
