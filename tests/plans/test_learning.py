"""Tests for the ML models: parity with NumPy, holdout performance and look-ahead bias."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from quotelake.plans.learning.dropout import dropout_risk, dropout_risks
from quotelake.plans.learning.factors import fit_common_factors, return_factors
from quotelake.plans.learning.forecast import forecast_volumes, volume_forecast
from quotelake.plans.learning.segments import coin_segments, segment_coins
from quotelake.sources.inputs import read_quotes
from tests.builders import at, quote, quotes, write_history
from tests.comparison import assert_same_rows
from tests.odd_rows import HISTORY

NUM_DAYS = 50


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate a one-factor market with mean-reverting volumes and frequent small-cap gaps."""
    rng = np.random.default_rng(8)
    market_returns = rng.normal(0, 0.03, NUM_DAYS)
    generated = []
    for index in range(100):
        coin_id, size_tier = f"coin-{index}", index % 5
        log_returns = rng.uniform(0.5, 1.5) * market_returns + rng.normal(
            0, 0.01, NUM_DAYS
        )
        for day, close in enumerate(np.exp(np.cumsum(log_returns)).tolist()):
            if size_tier == 0 and rng.random() < 0.4:
                continue
            volume = 10.0 ** (3 + 2 * size_tier) * rng.lognormal(0, 0.4)
            for hour in (4, 10, 16, 22):
                price, cap = (
                    scale * rng.lognormal(0, 0.003)
                    for scale in (1, 1e5 * 10**size_tier)
                )
                values = {"market_cap": cap * close, "total_volume": volume}
                generated.append(
                    quote(coin_id, at(day, hours=hour), price * close, **values)
                )
    return [*generated, *HISTORY]


@pytest.fixture(scope="module")
def generated_dir(rows, tmp_path_factory) -> str:
    return write_history(tmp_path_factory.mktemp("tables"), rows)


@pytest.fixture(params=["generated", "sample"])
def data_dir(request, generated_dir, sample_tables) -> str:
    return (
        generated_dir if request.param == "generated" else str(sample_tables / "sf0.01")
    )


def is_valid_row(row: dict, *measures: str) -> bool:
    return row["coin_id"] is not None and all(
        0 < (row[name] or 0) < math.inf for name in measures
    )


def perturb_history_from_day(history_df, day):
    """Repartition the quotes and scale their price, market cap and volume from `day` onward."""
    factor = F.when(
        F.col("ingestion_ts").cast("date") >= day, F.length("coin_id")
    ).otherwise(1)
    measures = ("current_price", "market_cap", "total_volume")
    return history_df.repartition(3).withColumns(
        {name: factor * F.col(name) for name in measures}
    )


def test_factors_match_numpy_svd(spark, rows, generated_dir):
    valid_rows = (row for row in rows if is_valid_row(row, "current_price"))
    sort_columns = ("ingestion_ts", "page_number", "current_price")
    closes = {
        (row["coin_id"], row["ingestion_ts"].date()): row["current_price"]
        for row in sorted(
            valid_rows, key=lambda row: [row[name] for name in sort_columns]
        )
    }
    coins, days = (sorted(set(part)) for part in zip(*closes))
    matrix = np.zeros((len(coins), len(days)))
    for (coin_id, day), close in closes.items():
        prev_close = closes.get((coin_id, day - timedelta(days=1)), close)
        matrix[coins.index(coin_id), days.index(day)] = np.clip(
            np.log(close / prev_close), -0.2, 0.2
        )
    u, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)

    explained_ratios = singular_values**2 / np.square(matrix).sum()
    expected = zip((1, 2, 3), singular_values.tolist(), explained_ratios.tolist())
    assert_same_rows(return_factors(spark, generated_dir), expected)

    low_rank_matrix = u[:, :3] * singular_values[:3] @ vt[:3]
    cells = spark.sql(
        "SELECT coin_id, ingestion_date, sum(loading * value) FROM dev_gold.factor_loadings"
        " JOIN dev_gold.factor_values USING (factor) GROUP BY ALL"
    ).collect()
    assert len(cells) >= np.count_nonzero(matrix)
    for coin_id, day, cell in cells:
        assert cell == pytest.approx(
            low_rank_matrix[coins.index(coin_id), days.index(day)], abs=1e-9
        )


def test_factors_beyond_matrix_rank_are_zero(spark):
    factors = fit_common_factors(
        quotes(spark, quote("a", at(0), 1.0), quote("a", at(1), 9.0))
    )
    assert_same_rows(factors.strengths, [(1, 0.2, 1.0), (2, 0.0, 0.0), (3, 0.0, 0.0)])


def test_segments_are_compact_and_assign_coins_to_nearest_centroid(spark, data_dir):
    coins = coin_segments(spark, data_dir).collect()
    features = np.array([row[1:4] for row in coins])
    segments = np.array([row[4] for row in coins])
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))

    centroids = np.array(
        [z_scores[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.square(z_scores[:, None] - centroids).sum(axis=2)
    assert (
        np.square(z_scores - centroids[segments]).sum() <= np.square(z_scores).sum() / 2
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95


def test_features_match_numpy_and_segments_are_independent_of_partitioning(
    spark, rows, generated_dir
):
    measures = ("current_price", "market_cap", "total_volume")
    log_values = defaultdict(list)
    for row in rows:
        if is_valid_row(row, *measures):
            log_values[row["coin_id"]].append(
                [math.log(row[name]) for name in measures]
            )
    columns = {
        coin_id: np.array(values).T
        for coin_id, values in log_values.items()
        if len(values) >= 10
    }
    expected = [
        (coin_id, cap.mean(), (volume - cap).mean(), price.std())
        for coin_id, (price, cap, volume) in columns.items()
    ]
    history_df = read_quotes(spark, generated_dir)
    segments_df = segment_coins(history_df)
    assert_same_rows(segments_df.drop("segment"), expected)
    assert_same_rows(segment_coins(history_df.repartition(5)), segments_df)


def test_each_coin_gets_own_segment_when_fewer_coins_than_segments(spark):
    caps = {"large": 1e9, "medium": 1e6, "small": 1e3}
    rows = (
        quote(name, at(day), market_cap=cap)
        for name, cap in caps.items()
        for day in range(10)
    )
    segments_df = segment_coins(quotes(spark, *rows)).select("coin_id", "segment")
    assert_same_rows(segments_df, [("large", 0), ("medium", 1), ("small", 2)])


def test_forecast_beats_previous_day_baseline_on_holdout(spark, data_dir):
    forecasts = volume_forecast(spark, data_dir).collect()
    actual, baseline, predicted = np.array([row[2:] for row in forecasts]).T
    assert len({row.forecast_date for row in forecasts}) == 14
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        baseline - actual
    )


def test_forecast_has_no_leakage_from_same_or_later_days(spark, generated_dir):
    history_df = read_quotes(spark, generated_dir)
    first_test_day = at(NUM_DAYS - 14).date()

    def get_first_day_forecasts(quotes_df):
        first_day_df = forecast_volumes(quotes_df).filter(
            F.col("forecast_date") == first_test_day
        )
        return dict(first_day_df.select("coin_id", "predicted").collect())

    baseline = get_first_day_forecasts(history_df)
    assert baseline and baseline == get_first_day_forecasts(
        perturb_history_from_day(history_df, first_test_day)
    )


def test_dropout_risk_meets_auc_threshold_on_holdout(spark, data_dir):
    scored = dropout_risk(spark, data_dir).collect()
    history_df = read_quotes(spark, data_dir).select(
        "coin_id", F.col("ingestion_ts").cast("date")
    )
    coin_days = set(history_df.distinct().collect())
    last_day = max(day for _, day in coin_days)
    assert sorted(row[:3] for row in scored) == sorted(
        (coin_id, day, (coin_id, day + timedelta(days=7)) not in coin_days)
        for coin_id, day in coin_days
        if coin_id is not None and 7 <= (last_day - day).days < 21
    )

    risks = np.array([row.risk for row in scored])
    dropped = np.array([row[2] for row in scored])
    roc_auc = (np.sign(risks[dropped][:, None] - risks[~dropped]).mean() + 1) / 2
    assert 0 <= risks.min() and risks.max() <= 1
    assert roc_auc >= 0.65


def test_dropout_risk_has_no_leakage_from_later_days(spark, generated_dir):
    history_df = read_quotes(spark, generated_dir)
    first_scoring_day = at(NUM_DAYS - 21).date()

    def get_first_day_risks(quotes_df):
        first_day_df = dropout_risks(quotes_df).filter(
            F.col("score_date") == first_scoring_day
        )
        return dict(first_day_df.select("coin_id", "risk").collect())

    perturbed_df = perturb_history_from_day(
        history_df, first_scoring_day + timedelta(days=1)
    ).filter(
        (F.col("ingestion_ts").cast("date") <= first_scoring_day)
        | F.col("coin_id").endswith("1")
    )
    baseline = get_first_day_risks(history_df)
    assert baseline and baseline == get_first_day_risks(perturbed_df)


@pytest.mark.parametrize("model", [segment_coins, forecast_volumes, dropout_risks])
def test_model_handles_single_coin_with_constant_values(spark, model):
    result = model(
        quotes(spark, *(quote("pegged", at(day)) for day in range(NUM_DAYS)))
    ).collect()
    assert result and all(math.isfinite(row[-1]) for row in result)
