"""Tests for bronze, extract and gold reports against hand-computed results on synthetic input."""

import math

from quotelake.plans.bronze.drift import bronze_schema_drift
from quotelake.plans.bronze.reconciliation import bronze_silver_reconciliation
from quotelake.plans.extract.retries import extract_retry_summary
from quotelake.plans.extract.throttling import api_throttling_report
from quotelake.plans.gold.rollup import period_rollup
from quotelake.plans.gold.targets import gold_target_differences
from tests.builders import at, coin, envelope, on, page, quote, response, run
from tests.comparison import assert_same_rows


def test_schema_drift_compares_against_previous_observed_day(answer):
    first_page = envelope(
        "1", at(0), page({"id": "a", "roi": None}, {"id": "b", "roi": math.nan}, 7)
    )
    later_page = envelope("3", at(3), '[{"id": "a", "roi": 1, "roi": "1", "ID": true}]')
    raw_pages = [first_page, first_page, envelope("2", at(1), "[]"), later_page]
    assert_same_rows(
        answer(bronze_schema_drift, bronze_pages=raw_pages),
        [
            (on(0), "id", "string", 2, "appeared", True),
            (on(0), "roi", "null", 1, "appeared", False),
            (on(0), "roi", "number", 1, "appeared", False),
            (on(3), "id", "string", 1, "kept", True),
            (on(3), "ID", "boolean", 1, "appeared", False),
            (on(3), "roi", "string", 1, "appeared", False),
            (on(3), "roi", "null", 0, "vanished", False),
            (on(3), "roi", "number", 0, "vanished", False),
        ],
    )


def test_reconciliation_compares_sets_of_prices(answer):
    raw_pages = [
        envelope("equal", at(0), page(coin("a", None), coin(None))),
        envelope("unequal", at(1), page(coin("a"), coin("missing"))),
        envelope("new", at(2), page(coin("a"))),
        envelope("rejected", at(3), page(coin("a", "junk"))),
    ]
    history = [quote("a", at(0), None), quote("a", at(1)), quote("a", at(1), None)]
    assert_same_rows(
        answer(
            bronze_silver_reconciliation,
            [*history, quote("extra", at(1))],
            bronze_pages=raw_pages,
        ),
        [
            (at(0), 1, 0, 0, 0, "matches"),
            (at(1), 2, 1, 1, 1, "differs"),
            (at(2), 1, 1, 0, 0, "not_loaded"),
        ],
    )


def test_run_delay_is_measured_to_first_successful_attempt(answer):
    attempts = [
        run(n, at(minutes=3 * n), run_id="retried", try_number=n) for n in (1, 2, 3)
    ]
    log = [
        response(key, page_number, 1, 200, page(coin("a")))
        for key in (2, 3)
        for page_number in (1, 2, 3)
    ]
    log.append(response(1, 1, 1, None, None))
    assert_same_rows(
        answer(
            extract_retry_summary,
            extract_runs=[*attempts, run(4, at(1))],
            api_responses=log,
        ),
        [
            ("retried", 3, 2, "transport_error", "landed", 180),
            ("manual:4", 1, 0, "incomplete", "incomplete", None),
        ],
    )


def test_latency_percentiles_use_nearest_rank_method(answer):
    responses = [(429, 40), (400, 10), (399, 30), (200, 20), (None, None)]
    log = [
        response(1, 1, n, code, None, elapsed_ms=ms)
        for n, (code, ms) in enumerate(responses, 1)
    ]
    log += [log[0], response(9, 1, 1, 200, None, elapsed_ms=None)]
    assert_same_rows(
        answer(api_throttling_report, extract_runs=[run(1, at(0))], api_responses=log),
        [
            (on(0), "markets_top", 5, 1, 1, 1, 4, 20, 40),
            (on(0), None, 1, 0, 0, 0, 0, None, None),
        ],
    )


def test_rollup_averages_over_rows_and_starts_weeks_on_monday(answer):
    sunday, monday = at(0), at(1)
    history = [
        quote("a", sunday, 1.0),
        *[quote("a", monday, 4.0)] * 2,
        quote(None, monday, None),
    ]
    expected = [
        ("week", on(-6), False, "a", 1, 1.0, 10.0),
        ("week", on(-6), True, None, 1, None, 10.0),
        ("week", on(1), False, "a", 2, 4.0, 20.0),
        ("week", on(1), False, None, 1, None, 10.0),
        ("week", on(1), True, None, 3, None, 30.0),
    ]
    for period in (("month", on(0)), ("all", None)):
        expected.append((*period, False, "a", 3, 3.0, 30.0))
        expected.append((*period, False, None, 1, None, 10.0))
        expected.append((*period, True, None, 4, None, 40.0))
    assert_same_rows(answer(period_rollup, history).drop("max_market_cap"), expected)


def test_target_diff_ignores_rounding_errors(answer):
    history = [quote(coin_id, at(0)) for coin_id in ("same", "moved", "unpriced")]
    staged = [quote("same", at(0), 1 + 1e-12), quote("moved", at(0), 1.000001)]
    staged += [quote("unpriced", at(0), None), quote(None, at(2))]
    result_df = answer(gold_target_differences, history, stg_coins_markets=staged)
    assert_same_rows(
        result_df.select("coin_id", "difference", "old_avg_price", "new_avg_price"),
        [
            ("moved", "changed", 1.0, 1.000001),
            ("unpriced", "changed", 1.0, None),
            (None, "added", None, 1.0),
        ],
    )
