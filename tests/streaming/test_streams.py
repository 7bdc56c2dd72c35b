"""Streaming tests for late, duplicate and out-of-order rows, and crashes before checkpointing."""

import itertools
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from quotelake import Lake
from quotelake.plans.bronze.quarantine import QUARANTINE
from quotelake.schemas import API_RESPONSE
from quotelake.sources.tables import Table
from quotelake.streaming.alerts import PRICE_ANCHORS, follow_alerts, read_alerts
from quotelake.streaming.candles import HOURLY_CANDLES, follow_candles
from quotelake.streaming.gold import (
    LIVE_DAILY,
    LIVE_LATEST,
    follow_daily,
    follow_latest,
)
from quotelake.streaming.ingest import QUOTE_ORIGINS, follow_raw_pages
from quotelake.streaming.outages import OUTAGES, follow_outages
from quotelake.streaming.replica import follow_changes, read_replica
from quotelake.streaming.runner import replay
from tests.builders import (
    at,
    change,
    changes,
    coin,
    day_partition,
    envelope,
    envelopes,
    make_dataframe,
    page,
    select_prices,
    quote,
    quotes,
    response,
)
from tests.comparison import assert_same_rows, file_scans


@pytest.fixture
def deliver(spark, lake, tmp_path, monkeypatch):
    """Feed rows to a streaming job, optionally crashing and restarting it after its nth commit."""
    input_dir = str(tmp_path / "inbox")
    original_commit = Table.commit

    def run_stream(job, schema):
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job(Lake(spark, lake.root.url), stream_df).awaitTermination()

    def deliver(job, df, crash_after=None):
        commit_counter = itertools.count(1)

        def commit_and_crash(*args):
            version = original_commit(*args)
            if next(commit_counter) == crash_after:
                raise RuntimeError("made-up crash")
            return version

        df.write.mode("append").parquet(input_dir)
        if crash_after:
            with monkeypatch.context() as patch:
                patch.setattr(Table, "commit", commit_and_crash)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    run_stream(job, df.schema)
        run_stream(job, df.schema)

    return deliver


def test_late_quote_is_counted_once_and_updates_only_its_partition(
    spark, lake, deliver
):
    deliver(
        follow_daily, quotes(spark, quote("a", at(0), 1.0), quote(None, at(9), None))
    )
    deliver(follow_daily, quotes(spark, *[quote("a", at(0), 4.0)] * 2), crash_after=1)
    daily = lake.table(LIVE_DAILY)
    metrics_df = daily.read().select(
        "coin_id", "avg_price", "total_volume", "row_count"
    )
    assert_same_rows(metrics_df, [("a", 3.0, 30.0, 3), (None, None, 10.0, 1)])
    assert daily.version().days_unlike(daily.version(1)) == [day_partition(0)]


def test_older_quote_does_not_overwrite_latest(spark, lake, deliver):
    deliver(
        follow_latest,
        quotes(spark, quote("a", at(5), None), quote("b", at(1))),
        crash_after=1,
    )
    deliver(
        follow_latest,
        quotes(spark, quote("a", at(4)), quote("b", at(2)), quote(None, at(0))),
    )
    expected = [("a", at(5), None), ("b", at(2), 1.0), (None, at(0), 1.0)]
    assert_same_rows(select_prices(lake.table(LIVE_LATEST).read()), expected)


def test_out_of_order_insert_does_not_restore_deleted_key(spark, lake, deliver):
    delete = change(3, "D", quote("a", at(0)))
    update = change(4, "U", quote("b", at(0), 2.0))
    deliver(follow_changes, changes(spark, delete, update), crash_after=1)
    stale_inserts = [
        change(1, "I", quote("a", at(0))),
        change(2, "I", quote("b", at(0))),
    ]
    deliver(follow_changes, changes(spark, *stale_inserts, update))
    replica_df = read_replica(lake).select("coin_id", "current_price", "change_id")
    assert_same_rows(replica_df, [("b", 2.0, 4)])


def test_candles_include_late_quotes_and_ignore_duplicates(spark, lake, deliver):
    first = quote("a", at(0, minutes=30), 5.0)
    next_hour = quote("a", at(0, hours=1), 7.0)
    deliver(follow_candles, quotes(spark, first, next_hour), crash_after=1)
    deliver(follow_candles, quotes(spark, quote("a", at(0), 0.0)))
    deliver(follow_candles, quotes(spark, first, quote("a", at(0, minutes=10), 6.0)))
    assert_same_rows(
        lake.table(HOURLY_CANDLES).read(),
        [
            ("a", at(0), 6.0, 6.0, 5.0, 5.0, 2),
            ("a", at(0, hours=1), 7.0, 7.0, 7.0, 7.0, 1),
        ],
    )


def test_late_quote_retracts_invalidated_alert(spark, lake, deliver):
    on_time = [
        quote(coin_id, at(day), 100.0 + 4 * day) for coin_id in "ab" for day in (0, 3)
    ]
    deliver(follow_alerts, quotes(spark, *on_time))
    assert read_alerts(lake).count() == 2
    deliver(follow_alerts, quotes(spark, quote("a", at(2), 111.0)), crash_after=1)
    expected = [("a", at(2), 111.0, 100.0, "up"), ("b", at(3), 112.0, 100.0, "up")]
    assert_same_rows(read_alerts(lake), expected)


def test_alerts_read_each_input_row_once(spark, lake, tmp_path):
    df = quotes(spark, quote("a", at(0)), quote("a", at(1), 2.0))
    input_dir = str(tmp_path / "inbox")
    df.write.parquet(input_dir)
    query = follow_alerts(lake, spark.readStream.schema(df.schema).parquet(input_dir))
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 2


def test_alerts_skip_invalid_and_duplicate_quotes(spark, lake, deliver):
    invalid = [
        quote(None, at(0), 1.0),
        quote(None, at(1), 9.0),
        quote("a", at(0), None),
    ]
    deliver(follow_alerts, quotes(spark, *invalid, quote("a", at(0), 0.0)))
    assert read_alerts(lake).isEmpty()
    conflicting = [quote("a", at(2), 200.0), quote("a", at(2), 80.0, page_number=2)]
    deliver(
        follow_alerts,
        quotes(spark, *invalid, *[quote("a", at(1), 100.0), *conflicting] * 2),
    )
    assert_same_rows(read_alerts(lake), [("a", at(2), 80.0, 100.0, "down")])


def test_alerts_use_old_anchor_price_without_reading_its_partition(
    spark, lake, deliver, tmp_path
):
    deliver(follow_alerts, quotes(spark, quote("a", at(0), 100.0)))
    # Corrupt this partition so that any job that reads it fails.
    for file in (tmp_path / "lake").rglob(
        f"ingestion_date={day_partition(0)}/*.parquet"
    ):
        file.write_text("unreadable")
    deliver(follow_alerts, quotes(spark, quote("a", at(20), 95.0)), crash_after=2)
    deliver(follow_alerts, quotes(spark, quote("a", at(40), 90.0)))
    alerts_df = lake.table(PRICE_ANCHORS).read([day_partition(20), day_partition(40)])
    assert_same_rows(alerts_df, [("a", at(40), 90.0, 100.0)])


def test_late_failure_merges_two_outages_across_midnight(spark, lake, deliver):
    def make_responses(status, *minutes):
        rows = (
            response(n, 1, 1, status, None, requested_at=at(1, minutes=n))
            for n in minutes
        )
        return make_dataframe(spark, API_RESPONSE, rows)

    deliver(follow_outages, make_responses(None, -20, -10, 10, 20, 90), crash_after=1)
    assert lake.table(OUTAGES).read().count() == 3
    deliver(follow_outages, make_responses(200, 5))
    deliver(follow_outages, make_responses(None, 0, 10))
    assert_same_rows(
        lake.table(OUTAGES).read(),
        [
            (0, at(1, minutes=-20), at(1, minutes=20), 5, 5),
            (0, at(1, minutes=90), at(1, minutes=90), 1, 1),
        ],
    )


def test_late_original_does_not_overwrite_correction(spark, lake, deliver):
    correction = envelope("2", at(0), page(coin("a", 2.0), coin(None)))
    # The second page is deliberately malformed.
    original = [
        envelope("1", at(0), page(coin("a", 1.0), coin("b"))),
        envelope("1", at(0), "[{", page_number=2),
    ]
    deliver(follow_raw_pages, envelopes(spark, correction), crash_after=2)
    deliver(follow_raw_pages, envelopes(spark, *original))
    assert_same_rows(
        select_prices(lake.history.read()), [("a", at(0), 2.0), ("b", at(0), 1.0)]
    )
    quarantined_df = (
        lake.table(QUARANTINE).read().select("file_key", "position", "reason")
    )
    assert_same_rows(quarantined_df, [("2", 2, "null_id"), ("1", 0, "bad_json")])


def test_page_ingestion_avoids_redundant_table_scans(spark, lake, deliver):
    deliver(
        follow_raw_pages,
        envelopes(spark, envelope("1", at(0), page(coin("a"), coin(None)))),
    )
    correction = envelope("2", at(0), page(coin("a", 2.0), coin("b")))
    no_ids = envelope("3", at(1), page(coin(None)))
    no_data = envelope("4", at(2), None)
    with file_scans(spark) as count_scans:
        deliver(
            follow_raw_pages, envelopes(spark, correction, correction, no_ids, no_data)
        )
    assert count_scans(lake.history.spec.name) == 2
    assert count_scans(QUARANTINE.name) == 1
    assert_same_rows(
        select_prices(lake.history.read()), [("a", at(0), 2.0), ("b", at(0), 1.0)]
    )
    quarantined_df = lake.table(QUARANTINE).read().select("file_key", "reason")
    assert_same_rows(
        quarantined_df, [("1", "null_id"), ("3", "null_id"), ("4", "bad_json")]
    )


@pytest.fixture
def without_checkpoints(spark, tmp_path):
    """Copy the tables to a new lake without checkpoints, then run a job on old and new input."""

    def resume(job, df):
        shutil.copytree(tmp_path / "lake" / "tables", tmp_path / "moved" / "tables")
        new_lake = Lake(spark, str(tmp_path / "moved"))
        input_dir = str(tmp_path / "inbox")
        df.write.mode("append").parquet(input_dir)
        job(
            new_lake, spark.readStream.schema(df.schema).parquet(input_dir)
        ).awaitTermination()
        return new_lake

    return resume


def test_checkpoint_reset_does_not_lose_changes(spark, deliver, without_checkpoints):
    deliver(follow_changes, changes(spark, change(1, "I", quote("a", at(0)))))
    new_lake = without_checkpoints(
        follow_changes, changes(spark, change(2, "I", quote("b", at(0))))
    )
    assert_same_rows(read_replica(new_lake).select("coin_id"), [("a",), ("b",)])


def test_checkpoint_reset_does_not_duplicate_ingested_rows(
    spark, deliver, without_checkpoints
):
    old, new = (envelope(name, at(0), page(coin(name), coin(None))) for name in "ab")
    deliver(follow_raw_pages, envelopes(spark, old))
    new_lake = without_checkpoints(follow_raw_pages, envelopes(spark, new))
    assert (
        new_lake.history.read().count()
        == new_lake.table(QUARANTINE).read().count()
        == 2
    )


def test_daily_aggregation_rejects_checkpoint_reset(
    spark, deliver, without_checkpoints
):
    deliver(follow_daily, quotes(spark, quote("a", at(0))))
    with pytest.raises(StreamingQueryException, match="could count twice"):
        without_checkpoints(follow_daily, quotes(spark, quote("b", at(0))))


def test_single_quote_rewrites_one_bucket_of_latest_table(spark, lake, deliver):
    deliver(follow_latest, quotes(spark, *(quote(str(i), at(0)) for i in range(100))))
    deliver(follow_latest, quotes(spark, quote("7", at(1))))
    latest = lake.table(LIVE_LATEST)
    assert (
        len(latest.days()) > 10
        and len(latest.version().days_unlike(latest.version(1))) == 1
    )
    assert spark.table(LIVE_LATEST.name).count() == 100


def test_new_batch_does_not_rewrite_origins_or_history(spark, lake, deliver):
    def get_data_files():
        return {
            *lake.history.read().inputFiles(),
            *lake.table(QUOTE_ORIGINS).read().inputFiles(),
        }

    deliver(follow_raw_pages, envelopes(spark, envelope("1", at(0), page(coin("a")))))
    files_before = get_data_files()
    deliver(follow_raw_pages, envelopes(spark, envelope("2", at(0.5), page(coin("a")))))
    assert files_before < get_data_files()


def test_late_quote_rewrites_only_partitions_with_changed_alerts(spark, lake, deliver):
    deliver(
        follow_alerts,
        quotes(spark, *(quote("a", at(day), 2.0**day) for day in range(6))),
    )
    deliver(follow_alerts, quotes(spark, quote("a", at(1.5), 3.0)))
    anchors = lake.table(PRICE_ANCHORS)
    assert anchors.version().days_unlike(anchors.version(1)) == [
        day_partition(1),
        day_partition(2),
    ]
    assert read_alerts(lake).count() == 6


@pytest.mark.parametrize(
    "job, table",
    [
        (follow_daily, LIVE_DAILY),
        (follow_latest, LIVE_LATEST),
        (follow_alerts, PRICE_ANCHORS),
    ],
)
def test_result_is_independent_of_micro_batch_size(spark, lake, tmp_path, job, table):
    df = quotes(
        spark, *(quote("ab"[n % 2], at(n / 10), 9.0 + n % 5) for n in range(30))
    )
    small_batch_lake = Lake(spark, str(tmp_path / "in parts"))
    replay(lake, df, job)
    replay(small_batch_lake, df.repartition(2), job, max_bytes=1)
    assert (
        small_batch_lake.table(table).version().number
        > lake.table(table).version().number
    )
    assert_same_rows(small_batch_lake.table(table).read(), lake.table(table).read())
