"""Compare anchor point detection with a sequential scan of each full series."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.operators.anchors import (
    ThresholdBand,
    find_anchor_points,
    find_breakout_candidates,
    compute_final_anchors,
)
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, file_scans

BAND = ThresholdBand(0.9, 1.1)


def compute_expected_anchors(values):
    """Yield (position, value, previous anchor) for each value that becomes the anchor."""
    anchor = None
    for position, value in enumerate(values):
        if anchor is None or not 0.9 < value / anchor < 1.1:
            yield position, value, anchor
            anchor = value


@settings(database=None, deadline=None)
@given(st.lists(st.integers(80, 125).map(float), min_size=1, max_size=70))
def test_final_anchors_match_reference_for_every_start_index(values):
    expected = [
        list(compute_expected_anchors(values[start:]))[-1][1]
        for start in range(len(values))
    ]
    assert compute_final_anchors(np.array(values), BAND).tolist() == expected


def test_price_drift_within_band_yields_one_candidate_per_slice():
    candidates, _ = find_breakout_candidates(
        np.linspace(104, 109, 50_000), 100, 104, BAND
    )
    assert candidates.tolist() == [104]


@pytest.mark.parametrize("slice_rows", [25, 10_000])
def test_anchor_points_are_independent_of_slice_size(spark, slice_rows):
    steps = np.random.default_rng(5).normal(size=600)
    series = {
        "wild": np.exp(np.cumsum(0.08 * steps)),
        "calm": np.exp(np.cumsum(0.005 * steps)),
        "rising": 1.003 ** np.arange(600),
        "flat": np.ones(100),
        "on the edge": np.array([100.0, 110.0, 99.0, 89.1, 90.0]),
    }
    points = [
        {"key": key, "time": time, "value": value}
        for key, values in series.items()
        for time, value in enumerate(values.tolist())
    ]
    df = make_dataframe(
        spark, {"key": "string", "time": "bigint", "value": "double"}, points
    )
    expected = [
        (key, *point)
        for key, values in series.items()
        for point in compute_expected_anchors(values.tolist())
    ]
    assert_same_rows(
        find_anchor_points(df, "key", "time", "value", BAND, slice_rows), expected
    )


def test_long_series_is_detected_and_isolated_without_extra_scans(spark, tmp_path):
    series = {
        "long": [100.0 + 7 * (time % 5) for time in range(200)],
        None: [1.0, 1.05, 2.0],
    }
    points = [
        {"key": key, "time": time, "value": value}
        for key, values in series.items()
        for time, value in enumerate(values)
    ]
    path = str(tmp_path / "series")
    schema = {"key": "string", "time": "bigint", "value": "double"}
    make_dataframe(spark, schema, points).write.parquet(path)
    expected = [
        (key, *point)
        for key, values in series.items()
        for point in compute_expected_anchors(values)
    ]
    df = spark.read.parquet(path)
    with file_scans(spark) as count_scans:
        assert_same_rows(
            find_anchor_points(df, "key", "time", "value", BAND, 25), expected
        )
    assert count_scans("series") == 3
