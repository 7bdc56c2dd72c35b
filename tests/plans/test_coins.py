"""Tests for coin identity and listing history against hand-computed results."""

from quotelake.plans.coins.identity import (
    coin_id_lineage,
    coin_identity_history,
    symbol_collisions,
)
from quotelake.plans.coins.listings import coin_snapshot_changes, listing_spells
from tests.builders import at, on, quote
from tests.comparison import assert_same_rows


def test_reverting_to_previous_name_creates_new_version(answer):
    names = [
        (0, 1, "Old"),
        (1, 1, None),
        (2, 1, "Old"),
        (3, 2, "OLD"),
        (3, 1, "z"),
        (5, 1, "Old"),
    ]
    history = [
        quote("a", at(day), page_number=page, name=name) for day, page, name in names
    ]
    assert_same_rows(
        answer(coin_identity_history, [*history, quote("a", at(5), name="New")]),
        [
            ("a", 1, "a", "Old", at(0), at(3)),
            ("a", 2, "a", "OLD", at(3), at(5)),
            ("a", 3, "a", "Old", at(5), None),
        ],
    )


def test_lineage_links_coin_ids_transitively(answer):
    history = [
        quote("c", at(0), symbol=" X ", name="One"),
        quote("b", at(1), symbol="x", name="one"),
        quote("b", at(2), symbol="y", name="two"),
        quote("a", at(2), symbol="y", name="two"),
        quote("tab", at(0), symbol="x\t", name="one"),
        *(
            quote(coin_id, at(0), symbol=" ", name="blank")
            for coin_id in ("d", "e", None)
        ),
    ]
    expected = [(coin_id, "c", "a", 3) for coin_id in "abc"]
    expected += [
        (unlinked_id, unlinked_id, unlinked_id, 1) for unlinked_id in ("tab", "d", "e")
    ]
    assert_same_rows(answer(coin_id_lineage, history), expected)


def test_symbol_collisions_rank_by_market_cap_then_id(answer):
    history = [
        quote("c", at(0), symbol=" X", market_cap=5.0),
        quote("c", at(1), symbol=None, market_cap=99.0),
        quote("b", at(0), symbol="x", market_cap=5.0),
        quote("a", at(0), symbol="x", market_cap=None),
        quote("moved", at(0), symbol="x"),
        quote("moved", at(0), symbol="m", page_number=2),
        *(quote(coin_id, at(0), symbol=" ") for coin_id in "de"),
    ]
    expected = [("b", "x", 5.0, 3, 1), ("c", "x", 5.0, 3, 2), ("a", "x", None, 3, 3)]
    assert_same_rows(answer(symbol_collisions, history), expected)


def test_snapshot_diff_skips_days_without_coins(answer):
    history = [quote("same", at(day), None) for day in (0, 3)] + [quote(None, at(1))]
    history += [quote("gone", at(0)), quote("moving", at(0))]
    history += [
        quote("moving", at(3), 9.0),
        quote("moving", at(3), None, page_number=2),
    ]
    assert_same_rows(
        answer(coin_snapshot_changes, history).drop(
            "symbol", "market_cap", "total_volume"
        ),
        [
            (on(0), "same", "I", "same", None),
            (on(0), "gone", "I", "gone", 1.0),
            (on(0), "moving", "I", "moving", 1.0),
            (on(3), "gone", "D", None, None),
            (on(3), "moving", "U", "moving", None),
        ],
    )


def test_listing_period_ends_only_when_coin_is_missing_on_observed_day(answer):
    history = [quote("a", at(day), None) for day in (0, 0.5, 2, 4)]
    history += [quote(None, at(3)), quote("b", at(2))]
    assert_same_rows(
        answer(listing_spells, history),
        [
            ("a", 1, on(0), on(2), 2, False),
            ("a", 2, on(4), on(4), 1, True),
            ("b", 1, on(2), on(2), 1, False),
        ],
    )
