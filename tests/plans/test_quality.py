"""Tests for data quality audits against hand-computed results, with boundary cases per threshold."""

from quotelake.plans.quality.agreement import source_price_spreads
from quotelake.plans.quality.checks import (
    batch_page_audit,
    silver_quality_checks,
    source_freshness_gaps,
)
from quotelake.plans.quality.feed import change_feed_audit
from quotelake.plans.quality.suspects import price_spike_quotes, stale_price_runs
from tests.builders import at, change, on, quote
from tests.comparison import assert_same_rows


def test_counts_failures_per_check(answer):
    history = [
        *[quote(None, at(0), None, name=" ")] * 2,
        *[quote("repeated", at(0), page_number=3, market_cap=0.0)] * 3,
        quote("odd", at(0.5), 0.0, page_number=4, market_cap=None, total_volume=-1.0),
    ]
    failures = {
        "coin_id_not_null": 2,
        "symbol_not_null": 2,
        "name_not_null": 0,
        "price_not_null": 2,
        "price_positive": 1,
        "amounts_not_negative": 1,
        "page_in_range": 1,
        "key_unique": 3,
    }
    expected = [(on(0), name, 6, count, count == 0) for name, count in failures.items()]
    assert_same_rows(answer(silver_quality_checks, history), expected)


def test_counts_cross_page_duplicates_and_price_conflicts_independently(answer):
    history = [quote("slipped", at(0)), quote("slipped", at(0), None, page_number=2)]
    history += [quote("conflicting", at(0), price) for price in (1.0, 2.0)]
    history += [quote(None, at(0), float(page), page_number=page) for page in (1, 2)]
    assert_same_rows(
        answer(batch_page_audit, [*history, quote("slipped", at(0), source=None)]),
        [
            (at(0), "markets_top", 6, 2, 4, 2, 2, 1, 1),
            (at(0), None, 1, 1, 1, 0, 1, 0, 0),
        ],
    )


def test_reports_only_freshness_gaps_over_six_hours(answer):
    latest_ts = at(hours=12, microseconds=1)
    history = [quote("a", ts) for ts in (at(0), at(hours=6), latest_ts)]
    history.append(quote("a", at(hours=6, microseconds=1), source="just in time"))
    assert_same_rows(
        answer(source_freshness_gaps, [*history, quote("a", at(hours=1), source=None)]),
        [
            ("markets_top", at(hours=6), latest_ts, 21_600, False),
            (None, at(hours=1), latest_ts, 39_600, True),
        ],
    )


def test_spike_requires_fivefold_difference_from_both_adjacent_prices(answer):
    prices = [100.0, 2.0, 10.0, None, 2.0, 9.9, 1.0, 1.0, 50.0]
    history = [quote("a", at(day), price) for day, price in enumerate(prices)]
    expected = [
        ("a", at(1), 2.0, 100.0, 10.0, "down"),
        ("a", at(2), 10.0, 2.0, 2.0, "up"),
    ]
    assert_same_rows(answer(price_spike_quotes, history * 2), expected)


def test_stale_run_requires_three_quotes_spanning_full_day(answer):
    days_by_price = {
        1.0: (0, 0.5, 1),
        None: (0.7,),
        2.0: (2, 4, 4),
        3.0: (5, 5.5, 5.99),
        4.0: (6, 7, 20),
    }
    history = [
        quote("a", at(day), price)
        for price, days in days_by_price.items()
        for day in days
    ]
    expected = [("a", at(0), at(1), 1.0, 3, False), ("a", at(6), at(20), 4.0, 3, True)]
    assert_same_rows(answer(stale_price_runs, history), expected)


def test_spread_uses_latest_price_per_source_and_hour(answer):
    ticks = [
        (0, "x", 9.0),
        (30, "x", 2.0),
        (59, "y", 3.0),
        (59, None, 50.0),
        (60, "y", 7.0),
    ]
    ticks += [(120, "x", 4.0), (130, "y", 4.0)]
    history = [
        quote("a", at(minutes=minute), price, source=name)
        for minute, name, price in ticks
    ]
    assert_same_rows(
        answer(source_price_spreads, history), [("a", on(0), 2, 0.25, 0.5)]
    )


def test_change_feed_audit_detects_missing_duplicate_and_backdated_events(answer):
    events = [
        (10, "I", 0.5),
        (10, "I", 0.5),
        (11, "H", 0.5),
        (13, "U", 0.25),
        (17, "D", 2),
    ]
    feed = [
        change(seq, op, quote("a", at(0)), changed_at=at(day))
        for seq, op, day in events
    ]
    expected = [(on(0), 3, 1, 1, 1, 1, 21_600), (on(2), 1, 0, 0, 4, 0, 0)]
    assert_same_rows(answer(change_feed_audit, coin_changes=feed), expected)
