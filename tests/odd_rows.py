"""Synthetic edge-case rows for every input table. Much of the text is intentionally malformed."""

import json
import math
from datetime import datetime

from tests.builders import at, change, coin, envelope, page, quote, response, run

# Falls in a daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TS = datetime(2026, 3, 8, 2, 30)

LOADED_AT = at(21, hours=5)
TWICE = quote("twice", LOADED_AT, 2.0)
VALID_PAGE = page(coin("plain"))

HISTORY = [
    *[TWICE] * 3,
    quote("twice", LOADED_AT, 3.0, page_number=2),
    quote("twice", LOADED_AT, None, page_number=2),
    quote("tie", LOADED_AT, name="z"),
    quote("tie", LOADED_AT, name="\U0001f600"),
    quote("tie", LOADED_AT, name="ｚ"),
    *[quote(None, LOADED_AT)] * 2,
    quote("", LOADED_AT, symbol=" ", name=""),
    quote("Twice", LOADED_AT, symbol=" TWICE ", name="twice", source=None),
    quote(
        "nothing",
        LOADED_AT,
        None,
        symbol=None,
        name=None,
        market_cap=None,
        total_volume=None,
    ),
    quote("endless", at(3), math.inf, market_cap=math.inf, total_volume=math.inf),
    quote("negative", at(3), -1.0, market_cap=-5.0, total_volume=-7.0, page_number=0),
    quote("zero", at(3), 0.0, market_cap=0.0, total_volume=0.0, page_number=9),
    quote("clock", DST_GAP_TS, 1.0),
    quote("clock", DST_GAP_TS.replace(hour=3), 2.0),
    quote("clock", at(8, microseconds=-1), 4.0),
    quote("clock", at(8), 1e-12),
    quote("early", datetime(1969, 12, 31, 23, 59, 59, 500_000)),
    quote(None, at(-60)),
]

STAGED = [
    quote("twice", LOADED_AT, 5.0),
    quote("twice", LOADED_AT, None, page_number=3, symbol=None),
    quote(
        "nothing",
        LOADED_AT,
        None,
        symbol=None,
        name=None,
        market_cap=None,
        total_volume=None,
    ),
    *[quote(None, LOADED_AT)] * 2,
    *[quote("new", at(40))] * 2,
    quote("clock", DST_GAP_TS, 9.0),
    quote("endless", at(3), 1.0),
]

EDGE_CASE_CHANGES = [
    *[change(1, "U", quote("twice", LOADED_AT, 8.0))] * 2,
    change(2, "I", quote("gone", at(41))),
    change(3, "D", quote("gone", at(41)), changed_at=at(29)),
    change(4, "D", quote("clock", at(8))),
    change(5, "D", quote("tie", LOADED_AT)),
    change(6, "d", quote("zero", at(3))),
    change(7, "H", quote("twice", LOADED_AT)),
    change(8, "D", quote(None, LOADED_AT)),
    change(9, "I", quote("timeless", None)),
]

EDGE_CASE_PAYLOADS = [
    page(
        coin("twice", "7.5"), coin("twice", " 1e3 "), coin(None), coin(None), coin(888)
    ),
    page(coin("nan", math.nan, market_cap="NaN", total_volume=None)),
    page(
        coin(
            "twice",
            circulating_supply="12",
            roi={"times": 1.5},
            last_updated="2026-03-08Z",
        )
    ),
    page(
        coin(
            "tie",
            circulating_supply=True,
            roi=[1],
            last_updated="2026-03-08T02:30:00.5Z",
        )
    ),
    page(coin('quo"te\\', name="line\nbreak é \U0001f600", tags=["a", {"id": 1}])),
    VALID_PAGE.replace('"current_price"', '"current_price": "junk", "current_price"'),
    VALID_PAGE.replace('"id"', '"ID"'),
    page(
        coin("junk", "1f"), coin("flag", True), coin("nested", [1]), coin("blank", "")
    ),
    page(coin("plain"), None, 7, json.dumps(coin("text")), [coin("nested")], {}),
    VALID_PAGE[:-5],
    VALID_PAGE + " trailing",
    VALID_PAGE + ', "more": 1}',
    VALID_PAGE.replace('"', "'"),
    json.dumps(coin("alone")),
    f" \n{VALID_PAGE}\t",
    *("[]", "[ ]", "{}", "null", "7", '"text"', "", " ", None),
]

EDGE_CASE_ENVELOPES = [
    *(
        envelope(f"odd-{index:02}", LOADED_AT, payload)
        for index, payload in enumerate(EDGE_CASE_PAYLOADS)
    ),
    *[envelope("copied", DST_GAP_TS, page(coin(None), coin("clock", 6)))] * 2,
    envelope("half-bad", at(22), VALID_PAGE),
    envelope("half-bad", at(45), "[]", page_number=2),
    *[envelope("no-page", at(22), VALID_PAGE, page_number=None)] * 2,
    *(
        envelope(f"time-{index}", at(22), VALID_PAGE, ingestion_ts=raw_ts)
        for index, raw_ts in enumerate(
            [
                None,
                "2026-02-30T00:00:00",
                "2026-03-22 01:00:00",
                "2026-03-22T01:00:00Z",
                "now",
            ]
        )
    ),
    *(
        envelope(
            f"Bronze/coins_markets/ingestion_date={name}.json", DST_GAP_TS, VALID_PAGE
        )
        for name in (
            "2026-03-08/coins_markets_20260308T023000_a_b/c.json",
            "2026-03-09/coins_markets_20260308T023000_run",
            "2026-02-30/coins_markets_20260308T023000_run",
            "2026-03-08/coins_markets_20260308T023000_",
        )
    ),
]

ERROR_BODIES = [
    '{"status": {"error_message": "slow down"}}',
    '{"status": {"error_message": null}}',
    '{"status": {}}',
    '{"status": "down"}',
    '{"status": null}',
    *("{}", "[1]", "<html>", "", None),
]

# Negative IDs avoid collisions with the runs in the sample tables.
SECOND_PAGE_ATTEMPTS = {
    **{-1 - index: [(200, body)] for index, body in enumerate(EDGE_CASE_PAYLOADS)},
    **{-100 - index: [(429, body)] * 3 for index, body in enumerate(ERROR_BODIES)},
    -200: [(500, ""), (None, None), (200, VALID_PAGE)],
    -201: [(500, ""), (500, ""), (399, VALID_PAGE)],
    -202: [(500, "")] * 3 + [(200, VALID_PAGE)],
    -203: [(400, "")] * 2,
}

EDGE_CASE_RUNS = [
    *(
        run(extract_id, LOADED_AT, run_id="shared")
        for extract_id in SECOND_PAGE_ATTEMPTS
    ),
    run(-300, DST_GAP_TS),
    run(-301, at(0)),
]

EDGE_CASE_RESPONSES = [
    *(
        response(key, page_number, 1, 200, VALID_PAGE)
        for key in SECOND_PAGE_ATTEMPTS
        for page_number in (1, 3, 3, 4)
    ),
    *(
        response(extract_id, 2, attempt, *status_and_body)
        for extract_id, responses in SECOND_PAGE_ATTEMPTS.items()
        for attempt, status_and_body in enumerate(responses, 1)
    ),
    *(response(-300, page_number, 1, 200, VALID_PAGE) for page_number in (1, 2, 3)),
    response(-400, 1, 1, 503, "", requested_at=DST_GAP_TS, elapsed_ms=None),
    response(
        -400, 1, 2, 503, "", requested_at=DST_GAP_TS.replace(minute=40), elapsed_ms=None
    ),
]

EDGE_CASE_LOOKUPS = [
    {"lookup_id": -index, "coin_id": coin_id, "as_of_ts": as_of_ts}
    for index, (coin_id, as_of_ts) in enumerate(
        [
            ("twice", LOADED_AT),
            ("nothing", at(99)),
            (None, at(99)),
            ("zero", None),
            ("zero", at(4)),
        ],
        1,
    )
]

EDGE_CASE_ROWS = {
    "coins_markets": HISTORY,
    "stg_coins_markets": STAGED,
    "coin_changes": EDGE_CASE_CHANGES,
    "bronze_pages": EDGE_CASE_ENVELOPES,
    "extract_runs": EDGE_CASE_RUNS,
    "api_responses": EDGE_CASE_RESPONSES,
    "quote_lookups": EDGE_CASE_LOOKUPS,
}
