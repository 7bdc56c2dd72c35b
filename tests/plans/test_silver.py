"""Tests for silver history jobs: effects on data files and auxiliary tables, and idempotency."""

import json
import math
from datetime import timedelta, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotelake import Lake
from quotelake.plans.bronze.screening import REJECTED_FILES, validate_files
from quotelake.plans.quality.gate import HELD_QUOTES, load_with_quality_gate
from quotelake.plans.silver.backfill import backfill
from quotelake.plans.silver.changes import apply_changes, deciding_changes
from quotelake.plans.silver.dedupe import SURPLUS_QUOTES, dedupe_history
from quotelake.plans.silver.differences import diff_versions
from quotelake.plans.silver.export import quotes_to_envelopes, silver_export_as_pages
from quotelake.plans.silver.merge import merge_into_history
from quotelake.plans.silver.scan import read_time_range
from quotelake.plans.silver.strict import AMBIGUOUS_BATCHES, merge_strictly
from quotelake.plans.silver.upkeep import compact, find_expired_folders
from quotelake.schemas import QUOTE
from quotelake.sources.inputs import read_quotes
from tests.builders import (
    at,
    change,
    changes,
    coin,
    day_partition,
    envelope,
    envelopes,
    page,
    select_prices,
    quote,
    quotes,
)
from tests.comparison import assert_same_rows, file_scans, get_physical_plan
from tests.odd_rows import HISTORY

INITIAL_ROWS = [
    ("a", at(0), 1.0),
    ("a", at(1), 2.0),
    ("b", at(1), 3.0),
    ("a", at(2), 4.0),
]


@pytest.fixture
def history(spark, lake):
    lake.history.append(quotes(spark, *(quote(*row) for row in INITIAL_ROWS)))
    return lake.history


def get_changed_days(history):
    return history.version().days_unlike(history.version(1))


def test_merge_appends_new_batch_without_rewriting_partition(spark, history):
    files = set(history.read().inputFiles())
    merge_into_history(history, quotes(spark, quote("a", at(1, hours=1))))
    assert files < set(history.read().inputFiles())
    assert_same_rows(
        select_prices(history.read()), [*INITIAL_ROWS, ("a", at(1, hours=1), 1.0)]
    )


def test_merge_updates_from_last_page_and_rewrites_only_affected_partition(
    spark, history
):
    staged_df = quotes(
        spark, quote("b", at(1), 9.0), quote("b", at(1), None, page_number=2)
    )
    merge_into_history(history, staged_df)
    assert get_changed_days(history) == [day_partition(1)]
    diff_df = diff_versions(history, history.version(1), history.version())
    assert_same_rows(
        diff_df.select("coin_id", "current_price", "change"),
        [("b", 3.0, "removed"), ("b", None, "added")],
    )
    assert all(day_partition(1) in file for file in diff_df.inputFiles())


def test_merge_appends_late_page_without_rewriting_partition(spark, history):
    files = set(history.read().inputFiles())
    merge_into_history(history, quotes(spark, quote("c", at(1), page_number=2)))
    assert files < set(history.read().inputFiles())
    assert_same_rows(select_prices(history.read()), [*INITIAL_ROWS, ("c", at(1), 1.0)])


def test_merge_scans_target_keys_and_rows_once_each(spark, history):
    with file_scans(spark) as count_scans:
        merge_into_history(
            history, quotes(spark, quote("b", at(1), 9.0), quote("c", at(1)))
        )
    assert count_scans(history.spec.name) == 2


def test_merge_preserves_existing_duplicates_and_never_matches_null_ids(spark, history):
    unmatched = [
        (None, at(0), 5.0),
        (None, at(1), 5.0),
        ("c", at(1), 6.0),
        ("c", at(1), 7.0),
    ]
    history.append(
        quotes(spark, *(quote(*row) for row in unmatched), quote("b", at(1), 8.0))
    )
    inserted = [
        (None, at(0), 5.0),
        (None, at(1), 5.0),
        (None, at(1), 5.0),
        ("", at(1), None),
    ]
    staged = [*inserted, *[("b", at(1), 9.0), ("new", at(2), 1.0)] * 2]
    days = merge_into_history(history, quotes(spark, *(quote(*row) for row in staged)))
    assert days == [day_partition(0), day_partition(1), day_partition(2)]
    assert merge_into_history(history, quotes(spark)) == []
    unchanged = [row for row in INITIAL_ROWS if row[0] != "b"]
    assert_same_rows(
        select_prices(history.read()),
        [
            *unchanged,
            *unmatched,
            *inserted,
            *[("b", at(1), 9.0)] * 2,
            ("new", at(2), 1.0),
        ],
    )


def test_merge_rejects_null_ingestion_ts(spark, history):
    with pytest.raises((PySparkException, Py4JJavaError), match="without ingestion_ts"):
        merge_into_history(
            history, quotes(spark, quote("a", at(0), 7.0), quote("a", None))
        )
    assert_same_rows(select_prices(history.read()), INITIAL_ROWS)


def test_failed_merge_leaves_history_unchanged(spark, history):
    staged_df = quotes(spark, quote("a", at(0), 7.0), quote("b", at(1))).repartition(2)
    failing_col = F.when(
        F.col("coin_id") == "b", F.raise_error("made-up failure")
    ).otherwise("top")
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        merge_into_history(history, staged_df.withColumn("source", failing_col))
    assert_same_rows(select_prices(spark.table("silver.coins_markets")), INITIAL_ROWS)


def test_strict_merge_rejects_only_ambiguous_batch(spark, lake, history):
    ambiguous = [("a", at(1), 5.0), ("a", at(1), 6.0), ("b", at(1), 7.0)]
    unmatched = [
        ("new", at(2), 5.0),
        ("new", at(2), 6.0),
        (None, at(2), 1.0),
        (None, at(2), 1.0),
    ]
    staged = [*ambiguous, *unmatched, ("a", at(2), 8.0)]
    failed_df = merge_strictly(lake, quotes(spark, *(quote(*row) for row in staged)))
    assert_same_rows(failed_df, [(at(1), 1)])
    assert_same_rows(select_prices(lake.table(AMBIGUOUS_BATCHES).read()), ambiguous)
    assert_same_rows(
        select_prices(history.read()),
        [*INITIAL_ROWS[:3], ("a", at(2), 8.0), *unmatched],
    )


def test_strict_merge_revalidates_after_concurrent_commit(
    spark, lake, history, monkeypatch
):
    staged = [("new", at(2), 5.0), ("new", at(2), 6.0), (None, at(3), 1.0)]
    original_commit = history.commit

    def commit_after_concurrent_write(draft, load):
        Lake(spark, lake.root.url).history.append(
            quotes(spark, quote("new", at(2))), "rival"
        )
        return original_commit(draft, load)

    monkeypatch.setattr(history, "commit", commit_after_concurrent_write)
    for _ in range(2):
        failed_df = merge_strictly(
            lake, quotes(spark, *(quote(*row) for row in staged)), "load"
        )
        assert_same_rows(failed_df, [(at(2), 1)])
    assert_same_rows(select_prices(lake.table(AMBIGUOUS_BATCHES).read()), staged[:2])
    assert_same_rows(
        select_prices(history.read()), [*INITIAL_ROWS, ("new", at(2), 1.0), staged[2]]
    )


def test_quality_gate_holds_batch_only_above_five_percent_invalid(spark, lake, history):
    def make_batch(day, size):
        return [quote(str(i), at(day), float(i)) for i in range(size)]

    results_df = load_with_quality_gate(
        lake, quotes(spark, *make_batch(1, 19), *make_batch(2, 20))
    )
    assert_same_rows(
        results_df, [(at(1), 19, 1, "held", 2), (at(2), 20, 1, "published", 21)]
    )
    assert_same_rows(lake.table(HELD_QUOTES).read(), quotes(spark, *make_batch(1, 19)))
    assert get_changed_days(history) == [day_partition(2)]


def test_apply_changes_is_idempotent(spark, history):
    changes_df = changes(
        spark,
        change(2, "D", quote("a", at(1)), changed_at=at(0)),
        change(1, "U", quote("a", at(1), 9.0)),
        change(3, "U", quote("unknown", at(1), 5.0)),
    )
    for _ in range(2):
        apply_changes(history, deciding_changes(changes_df))
        assert_same_rows(
            select_prices(history.read()),
            [INITIAL_ROWS[0], *INITIAL_ROWS[2:], ("unknown", at(1), 5.0)],
        )
    assert get_changed_days(history) == [day_partition(1)]


def test_backfill_replaces_entire_batches_within_date_range(spark, lake, history):
    raw_df = envelopes(
        spark,
        envelope("1 original", at(1), page(coin("a"), coin("b"))),
        envelope("2 corrected", at(1), page(coin("a", 8.0), coin(None))),
        envelope("3 damaged", at(1), page(coin("a", 9.0))),
        envelope("3 damaged", at(5), "[]", page_number=2),
        envelope("outside", at(2), page(coin("a", 9.0))),
    )
    expected = [INITIAL_ROWS[0], ("a", at(1), 8.0), (None, at(1), 1.0), INITIAL_ROWS[3]]
    for _ in range(2):
        backfill(lake, raw_df, at(1).date(), at(1).date())
        assert_same_rows(select_prices(history.read()), expected)
    assert get_changed_days(history) == [day_partition(1)]
    rejected_df = lake.table(REJECTED_FILES).read().distinct()
    assert_same_rows(rejected_df, [(None, "3 damaged", "empty_page")])


def test_union_of_deduplicated_and_removed_rows_equals_input(spark, lake):
    df = quotes(spark, *HISTORY)
    for _ in range(2):
        lake.history.append(df)
    for _ in range(2):
        dedupe_history(lake)
        deduped_df = lake.history.read()
        assert_same_rows(
            deduped_df.union(lake.table(SURPLUS_QUOTES).read()), df.union(df)
        )
    assert len(deduped_df.inputFiles()) == len(lake.history.days())
    assert lake.history.version(4).days_unlike(lake.history.version(3)) == []


def test_dedupe_preserves_added_columns_in_removed_rows(spark, lake, history):
    history.add_columns({"roi_times": "double"})
    history.append(
        quotes(spark, quote(None, at(0))).withColumn("roi_times", F.lit(7.0))
    )
    dedupe_history(lake)
    assert_same_rows(lake.table(SURPLUS_QUOTES).read().select("roi_times"), [(7.0,)])


def test_compaction_allows_old_version_folders_to_expire(spark, history):
    history.append(quotes(spark, quote("c", at(1))))
    assert compact(history) == [day_partition(1)]
    assert compact(history) == []
    assert len(history.read([day_partition(1)]).inputFiles()) == 1
    assert_same_rows(select_prices(history.read()), [*INITIAL_ROWS, ("c", at(1), 1.0)])

    assert find_expired_folders(history, keep_versions=2) == []
    expired = find_expired_folders(history, keep_versions=1)
    assert len(expired) == 2 and all(
        folder.endswith(day_partition(1)) for folder in expired
    )


def test_read_time_range_prunes_partitions(history):
    tz_aware_start = at(1, hours=9).replace(tzinfo=timezone(timedelta(hours=9)))
    result_df = read_time_range(history, tz_aware_start, at(2))
    assert_same_rows(select_prices(result_df), INITIAL_ROWS[1:3])
    assert all(day_partition(1) in file for file in result_df.inputFiles())
    assert "GreaterThanOrEqual(ingestion_ts" in get_physical_plan(result_df)


def test_exported_pages_round_trip(spark, lake):
    landed_paths = lake.bronze.land(
        quotes_to_envelopes(quotes(spark, *HISTORY)), "export"
    )
    reloaded_df = validate_files(lake.bronze.read(landed_paths)).quotes.select(*QUOTE)
    expected = [
        [None if value == math.inf else value for value in row.values()]
        for row in HISTORY
    ]
    assert_same_rows(reloaded_df, expected)


def test_export_preserves_all_quotes_and_sorts_by_market_cap_desc(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.001")
    exported = []
    for row in silver_export_as_pages(spark, data_dir).collect():
        coins = json.loads(row.data)
        caps = [
            -math.inf if item["market_cap"] is None else item["market_cap"]
            for item in coins
        ]
        assert row.quotes == len(coins) and caps == sorted(caps, reverse=True)
        page_metadata = (row.page_number, row.ingestion_ts, row.source)
        exported += [(*item.values(), *page_metadata) for item in coins]

    source_rows = read_quotes(spark, data_dir).collect()
    expected = [
        (*row[:7], row.ingestion_ts.isoformat(), row.source) for row in source_rows
    ]
    assert sorted(exported, key=repr) == sorted(expected, key=repr)
