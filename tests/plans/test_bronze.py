"""Tests for bronze parsing, validation and quarantine, using synthetic malformed payloads."""

import json
import math

from quotelake.plans.bronze.file_names import bronze_file_catalog
from quotelake.plans.bronze.pages import parse_pages
from quotelake.plans.bronze.quarantine import QUARANTINE, salvage
from quotelake.plans.bronze.screening import (
    REJECTED_FILES,
    validate_and_log_rejections,
    validate_files,
)
from tests.builders import (
    at,
    coin,
    envelope,
    envelopes,
    page,
    select_prices,
    quote,
    quotes,
)
from tests.comparison import assert_same_rows, get_physical_plan

VALID_PAGE = page(coin("good"))


def test_loads_records_with_tolerated_irregularities(spark):
    irregular_page = page(
        coin("null", None),
        coin("text", "7.5"),
        coin("nan", math.nan),
        coin(888, 1234567890123.25),
        coin("tiny", 1.23456789e-12, roi={"id": "nested"}),
        coin("repeated", "junk", again=2),
    ).replace('"again"', '"current_price"')
    loaded_df = validate_files(
        envelopes(spark, *[envelope("file", at(0), irregular_page)] * 2)
    ).quotes
    assert sorted(
        loaded_df.select("position", "coin_id", "current_price").collect()
    ) == [
        (1, "null", None),
        (2, "text", 7.5),
        (3, "nan", None),
        (4, "888", 1234567890123.25),
        (5, "tiny", 1.23456789e-12),
        (6, "repeated", 2.0),
    ]


def test_number_cast_to_string_preserves_fractional_part(spark):
    ids = [1, 1.0, 100.0, -0.5, 12345678.5, 10**20, "1.00"]
    loaded_df = validate_files(
        envelopes(spark, envelope("file", at(0), page(*map(coin, ids))))
    ).quotes
    expected = [
        "1",
        "1.0",
        "100.0",
        "-0.5",
        "12345678.5",
        "100000000000000000000",
        "1.00",
    ]
    assert_same_rows(
        loaded_df.select("coin_id", "symbol", "name"),
        [(text,) * 3 for text in expected],
    )


def test_classifies_nonstandard_json_values(spark):
    expected_errors = {
        "+INF": "bad_json",
        "-INF": "bad_json",
        "Infinity": "bad_json",
        "-Infinity": "bad_json",
        '{"a":1,"a":2}': "bad_number",
        '[{"b":{"a":1,"a":2},"id":3}]': "bad_number",
        'NaN,"notice":"\\" +INF Infinity"': None,
        'NaN,"name":{"a":1,"a":2},"symbol":null': None,
    }
    template = (
        '[{"id":"a","symbol":"a","name":"a","current_price":%s,"market_cap":null,%s}]'
    )
    pages = (
        envelope(value, at(0), template % (value, '"total_volume":1'))
        for value in expected_errors
    )
    result_df = parse_pages(envelopes(spark, *pages)).select("file_key", "fault")
    assert dict(result_df.collect()) == expected_errors


def test_invalid_page_rejects_entire_file(spark, lake):
    error_cases = {
        "no_page": {"page_number": None},
        "bad_time": {"ingestion_ts": "yesterday"},
        "bad_json": {"data": VALID_PAGE[:-1]},
        "empty_page": {"data": "[]"},
        "missing_key": {"data": page(coin("a", "junk"), {"id": "b"})},
        "bad_number": {"data": page(coin("a", "junk"))},
    }
    valid = [
        envelope(name, at(0), VALID_PAGE, page_number=2)
        for name in ("whole", *error_cases)
    ]
    invalid = [
        envelope(name, at(0), VALID_PAGE) | overrides
        for name, overrides in error_cases.items()
    ]
    loaded_df = validate_and_log_rejections(
        lake, envelopes(spark, *valid, *invalid)
    ).quotes
    assert_same_rows(loaded_df.select("file_key"), [("whole",)])
    assert_same_rows(
        lake.table(REJECTED_FILES).read(), [(None, name, name) for name in error_cases]
    )


def test_malformed_json_file_is_logged_as_rejected(lake, tmp_path):
    (tmp_path / "cut.json").write_text('[{"page_number": 1, "da')
    assert validate_and_log_rejections(
        lake, lake.bronze.read([str(tmp_path / "cut.json")])
    ).quotes.isEmpty()
    [rejected] = lake.table(REJECTED_FILES).read().collect()
    assert rejected.file_key.endswith("/cut.json")


def test_salvage_stages_valid_quotes_and_quarantines_invalid_records(spark, lake):
    elements = [coin("good"), "text", {"id": "partial"}, coin("junk", "x"), None]
    staged_df = salvage(
        lake,
        envelopes(
            spark, envelope("a", at(0), page(*elements)), envelope("b", at(0), "<p>")
        ),
    )
    assert_same_rows(select_prices(staged_df), [("good", at(0), 1.0)])

    quarantined = {row.position: row for row in lake.table(QUARANTINE).read().collect()}
    assert {
        position: (row.reason, row.field) for position, row in quarantined.items()
    } == {
        0: ("bad_json", None),
        2: ("not_object", None),
        3: ("missing_key", "symbol"),
        4: ("bad_number", "current_price"),
        5: ("not_object", None),
    }
    assert [quarantined[position].raw for position in (0, 2)] == ["<p>", "text"]
    assert [
        json.loads(quarantined[position].raw) for position in (3, 4, 5)
    ] == elements[2:]


def test_staging_keeps_only_latest_load_per_run(spark, lake):
    staging = lake.new_staging()
    other_run_df = lake.new_staging().replace(quotes(spark, quote("other", at(0))))
    staging.replace(quotes(spark, quote("first", at(0))))
    staging.replace(quotes(spark, quote("second", at(0))))
    assert_same_rows(
        spark.table("silver.stg_coins_markets").select("coin_id"), [("second",)]
    )
    assert_same_rows(other_run_df.select("coin_id"), [("other",)])
    assert spark.catalog.getTable("silver.stg_coins_markets").tableType == "EXTERNAL"


def test_second_load_removes_previous_staging_files(spark, lake, tmp_path):
    for coin_id in ("first", "second"):
        salvage(lake, envelopes(spark, envelope(coin_id, at(0), page(coin(coin_id)))))
    files = map(str, (tmp_path / "lake" / "staging").rglob("*.parquet"))
    assert_same_rows(spark.read.parquet(*files).select("coin_id"), [("second",)])


def test_file_catalog_prunes_payload_column(spark, sample_tables):
    plan = get_physical_plan(bronze_file_catalog(spark, str(sample_tables / "sf0.001")))
    assert (
        "ReadSchema: struct<file_key:string,ingestion_ts:string,landed_at:timestamp_ntz>"
        in plan
    )
