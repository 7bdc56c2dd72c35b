"""Tests for market metrics against hand-computed results, with ties, invalid prices and missing days."""

import math

from quotelake.plans.market.correlations import return_correlations
from quotelake.plans.market.daily import (
    daily_candles,
    daily_close_filled,
    daily_traded_volume,
    rolling_price_stats,
)
from quotelake.plans.market.indices import cap_weighted_index, capped_index_weights
from quotelake.plans.market.intraday import max_drawdown, price_ema, time_weighted_price
from quotelake.plans.market.overview import (
    market_cap_ranking,
    market_overview_daily,
    top_movers_daily,
)
from tests.builders import at, on, quote
from tests.comparison import assert_same_rows

# The valid, deduplicated prices are 4 at 6:00, 8 at 12:00, 2 at 18:00, and 6 two days later.
QUOTES = [
    quote("a", at(0.25), 4.0),
    quote("a", at(0.25), 4.0),
    quote("a", at(0.5), 8.0),
    quote("a", at(0.5), 1.0),
    quote("a", at(0.75), 2.0, page_number=2),
    quote("a", at(0.75), 99.0),
    *(
        quote("a", at(0.9), invalid_price)
        for invalid_price in (None, 0.0, -1.0, math.inf)
    ),
    quote(None, at(0.9), 5.0),
    quote("a", at(2.75), 6.0),
]


def series(coin_id, *prices, **overrides):
    return [
        quote(coin_id, at(day), float(price), **overrides)
        for day, price in enumerate(prices)
    ]


def test_daily_candles(answer):
    expected = [
        ("a", on(0), 4.0, 8.0, 2.0, 2.0, 3),
        ("a", on(2), 6.0, 6.0, 6.0, 6.0, 1),
    ]
    assert_same_rows(answer(daily_candles, QUOTES), expected)


def test_forward_fills_close_on_missing_days(answer):
    expected = [
        ("a", on(0), 2.0, 0, None),
        ("a", on(1), 2.0, 1, 0.0),
        ("a", on(2), 6.0, 0, 2.0),
    ]
    assert_same_rows(answer(daily_close_filled, QUOTES), expected)


def test_time_weighted_price_does_not_carry_past_midnight(answer):
    result_df = answer(time_weighted_price, [*QUOTES, quote("a", at(2), 2.0)])
    expected = [
        ("a", on(0), 14 / 3, 14 / 3, 64_800.0),
        ("a", on(2), 3.0, 4.0, 86_400.0),
    ]
    assert_same_rows(result_df, expected)


def test_ema_has_one_day_half_life(answer):
    decay_6h = 0.5**0.25
    ema = decay_6h * (decay_6h * 4 + (1 - decay_6h) * 8) + (1 - decay_6h) * 2
    expected = [
        ("a", on(0), at(0.75), 2.0, ema),
        ("a", on(2), at(2.75), 6.0, ema / 4 + 4.5),
    ]
    assert_same_rows(answer(price_ema, QUOTES), expected)


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(answer):
    history = [
        *QUOTES,
        *series("twice", 10, 10, 5, 9, 10, 5, 20),
        *series("rising", 1, 2),
    ]
    assert_same_rows(
        answer(max_drawdown, history),
        [
            ("a", 0.75, 8.0, at(0.5), at(0.75), None),
            ("twice", 0.5, 10.0, at(0), at(2), at(4)),
            ("rising", 0.0, 1.0, at(0), at(0), at(1)),
        ],
    )


def test_rolling_windows_use_calendar_days(answer):
    closes = {0: 1.0, 1: 2.0, 2: 8.0, 7: 5.0, 30: 1.0, 32: 7.0}
    volatility = math.log(2) / math.sqrt(2)
    assert_same_rows(
        answer(
            rolling_price_stats,
            [quote("a", at(day), close) for day, close in closes.items()],
        ),
        [
            ("a", on(0), 1.0, 1.0, 1.0, 0, None),
            ("a", on(1), 2.0, 1.5, 1.5, 1, None),
            ("a", on(2), 8.0, 11 / 3, 11 / 3, 2, volatility),
            ("a", on(7), 5.0, 5.0, 4.0, 2, volatility),
            ("a", on(30), 1.0, 1.0, 4.0, 2, volatility),
            ("a", on(32), 7.0, 4.0, 13 / 3, 0, None),
        ],
    )


def test_daily_traded_volume_uses_last_valid_value(answer):
    volumes = [
        (0.1, 1, 30.0),
        (0.5, 2, 20.0),
        (0.5, 1, 50.0),
        (0.9, 1, -1.0),
        (1, 1, 0.0),
    ]
    history = [
        quote("a", at(day), page_number=n, total_volume=value)
        for day, n, value in volumes
    ]
    expected = [("a", on(0), 3, 100.0, 20.0, 5.0), ("a", on(1), 1, 0.0, 0.0, None)]
    assert_same_rows(answer(daily_traded_volume, history), expected)


def test_correlation_requires_twenty_overlapping_returns_and_nonzero_variance(answer):
    prices = [1 + day % 3 for day in range(21)]
    history = series("wave", *prices) + series(
        "mirror", *(price**-2 for price in prices)
    )
    history += series("flat", *[3] * 21) + series("young", *prices[:20])
    assert_same_rows(
        answer(return_correlations, history),
        [
            ("mirror", "wave", 20, -1.0, -2.0),
            ("wave", "mirror", 20, -1.0, -0.5),
            *(("flat", benchmark, 20, None, 0.0) for benchmark in ("wave", "mirror")),
            *((coin_id, "flat", 20, None, None) for coin_id in ("wave", "mirror")),
        ],
    )


def test_index_return_uses_only_continuing_constituents(answer):
    history = series("large", 1, 2, market_cap=300.0) + series(
        "small", 4, 2, market_cap=100.0
    )
    history += [
        quote("leaving", at(0)),
        quote("new", at(3), 5.0),
        quote("new", at(5), 10.0),
    ]
    expected = [
        (on(0), 1000.0, 0),
        (on(1), 1625.0, 2),
        (on(3), 1625.0, 0),
        (on(5), 3250.0, 1),
    ]
    assert_same_rows(answer(cap_weighted_index, history), expected)


def test_index_selects_top_100_and_breaks_ties_by_id(answer):
    history = [
        row for n in range(100, 201) for row in series(str(n), 1, 9 if n == 200 else 1)
    ]
    assert_same_rows(
        answer(cap_weighted_index, history), [(on(0), 1e3, 0), (on(1), 1e3, 100)]
    )


def test_weight_cap_is_reapplied_after_redistribution(answer):
    caps = {"giant": 975.0, "second": 5.0} | {f"small{n}": 1.0 for n in range(20)}
    history = [quote(coin_id, at(0), market_cap=cap) for coin_id, cap in caps.items()]
    history += [quote(str(n), at(1)) for n in range(9)]
    expected = [
        (on(0), key, cap, cap / 1000, min(0.1, cap * 0.04)) for key, cap in caps.items()
    ]
    assert_same_rows(answer(capped_index_weights, history), expected)


def test_tied_market_caps_share_rank_and_leave_gap(answer):
    caps = [(0, "a", 5.0), (0, "b", 5.0), (0, "c", 1.0)]
    caps += [(1, "c", 9.0), (1, "a", 2.0), (3, "a", 1.0)]
    history = [
        quote(key, at(day), market_cap=cap) for day, key, cap in [*caps, (0, "d", 0.0)]
    ]
    ranks = [(1, None), (1, None), (3, None), (1, 2), (2, -1), (1, None)]
    expected = [
        (on(day), key, cap, *rank) for (day, key, cap), rank in zip(caps, ranks)
    ]
    assert_same_rows(answer(market_cap_ranking, history), expected)


def test_market_overview_counts_each_coin_once(answer):
    next_day_prices = [2, 2, 0.5, *[1] * 9]
    history = [
        row
        for n, price in enumerate(next_day_prices, 10)
        for row in series(str(n), 1, price)
    ]
    assert_same_rows(
        answer(market_overview_daily, [*history, *history, quote("11", at(3), 7.0)]),
        [
            (on(0), 12, 12_000.0, "10", 1 / 12, 10 / 12, 0, 0),
            (on(1), 12, 12_000.0, "10", 1 / 12, 10 / 12, 2, 1),
            (on(3), 1, 1000.0, "11", 1.0, 1.0, 0, 0),
        ],
    )


def test_top_movers_keeps_ten_gainers_and_breaks_ties_by_id(answer):
    history = [row for n in range(11, 22) for row in series(str(n), 1, 2)]
    history += (
        QUOTES + series("flat", 1, 1) + series("down", 4, 2) + series("worst", 4, 1)
    )
    expected = [
        (on(1), "gainer", rank, str(10 + rank), 2.0, 2.0) for rank in range(1, 11)
    ]
    expected += [
        (on(1), "loser", 1, "worst", 1.0, 0.25),
        (on(1), "loser", 2, "down", 2.0, 0.5),
    ]
    assert_same_rows(answer(top_movers_daily, history), expected)
