"""Tests that commits are atomic, idempotent, and preserve earlier versions and other partitions."""

from functools import partial
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotelake import Lake
from quotelake.functions.times import timestamp_literal
from quotelake.lake import HISTORY_TABLE, create_temp_lake
from quotelake.schemas import QUOTE
from quotelake.session import run_together
from quotelake.sources.layout import is_clustered_by
from quotelake.sources.tables import TableChange, CommitConflictError
from quotelake.sources.versions import TableSpec, VersionLog
from tests.builders import at, day_partition, select_prices, quote, quotes
from tests.comparison import assert_same_rows

INITIAL_ROWS = [("a", at(0), 1.0), ("b", at(1), 2.0)]

PLAIN_SPEC = TableSpec("kinds.plain", QUOTE, day_of="ingestion_ts", plain=True)
UNPARTITIONED_SPEC = TableSpec("kinds.unpartitioned", QUOTE)


@pytest.fixture
def history(spark, lake):
    lake.history.append(quotes(spark, *(quote(*row) for row in INITIAL_ROWS)))
    return lake.history


def doubled(rows):
    return rows.withColumn("current_price", 2 * F.col("current_price"))


def prepare_doubling_update(history, day):
    days = [day_partition(day)]
    return history.prepare(
        lambda base: TableChange(doubled(history.read(days, base)), days), days
    )


def test_unwritten_table_is_empty(spark, lake):
    lake.history.declare()
    assert lake.history.read().isEmpty()
    assert spark.table("silver.coins_markets").isEmpty()
    with pytest.raises(LookupError):
        lake.history.version(1)


def test_rewrite_preserves_files_in_other_partitions(spark, history):
    files = history.read([day_partition(1)]).inputFiles()
    history.rewrite([day_partition(0)], doubled)
    assert history.read([day_partition(1)]).inputFiles() == files
    assert_same_rows(
        select_prices(spark.table("silver.coins_markets")),
        [("a", at(0), 2.0), INITIAL_ROWS[1]],
    )


def test_failed_write_leaves_table_unchanged(spark, history):
    with pytest.raises(
        PySparkException, match="cannot store a row without ingestion_ts"
    ):
        history.replace(quotes(spark, quote("fine", at(0)), quote("timeless", None)))
    assert history.version().number == 1
    assert_same_rows(select_prices(spark.table("silver.coins_markets")), INITIAL_ROWS)


def test_readers_have_snapshot_isolation(history):
    draft = prepare_doubling_update(history, 0)
    snapshot_df = history.read()
    history.commit(draft)
    assert_same_rows(select_prices(snapshot_df), INITIAL_ROWS)


def test_commit_recomputes_only_conflicting_drafts(history):
    first, conflicting, disjoint = (
        prepare_doubling_update(history, day) for day in (0, 0, 1)
    )
    for draft in (first, conflicting, disjoint):
        history.commit(draft)
    assert_same_rows(
        select_prices(history.read()), [("a", at(0), 4.0), ("b", at(1), 4.0)]
    )
    assert history.version().writes_on([day_partition(1)]) == disjoint.written


def test_draft_without_partition_dependencies_conflicts_with_rewrites_not_appends(
    spark, history
):
    def prepare_copy():
        return history.prepare(
            lambda base: TableChange(history.read(at=base), base.writes), ()
        )

    draft = prepare_copy()
    history.append(quotes(spark, quote("c", at(0), 3.0)))
    assert set(draft.written[day_partition(0)]) < set(
        history.commit(draft).writes[day_partition(0)]
    )

    draft = prepare_copy()
    history.rewrite([day_partition(0)], doubled)
    history.commit(draft)
    assert_same_rows(
        select_prices(history.read()),
        [("a", at(0), 2.0), ("c", at(0), 6.0), INITIAL_ROWS[1]],
    )


def test_commit_raises_conflict_after_exhausting_retries(history, monkeypatch):
    monkeypatch.setattr(VersionLog, "claim", lambda log, version: False)
    with pytest.raises(CommitConflictError):
        history.restore(0)


def test_concurrent_writers_each_commit_once(spark, lake, history):
    writers = [Lake(spark, lake.root.url).history for _ in range(4)]
    run_together(
        spark,
        *(partial(writer.rewrite, [day_partition(0)], doubled) for writer in writers),
    )
    assert history.version().number == 5
    assert_same_rows(
        select_prices(spark.table("silver.coins_markets")),
        [("a", at(0), 16.0), INITIAL_ROWS[1]],
    )


@pytest.mark.parametrize("in_time_order", [True, False])
def test_bulk_load_shuffles_only_unclustered_input(
    spark, lake, tmp_path, in_time_order
):
    n_files = 2 * max(8, spark.sparkContext.defaultParallelism)
    day = F.expr("id div 100") if in_time_order else F.col("id") % n_files
    ts = (timestamp_literal(at(0)) + F.make_dt_interval(days=day)).alias("time")
    spark.range(100 * n_files, numPartitions=n_files).select(ts).write.parquet(
        str(tmp_path / "in")
    )
    df = spark.read.parquet(str(tmp_path / "in"))
    assert is_clustered_by(df, F.col("time")) == in_time_order

    table = lake.table(
        TableSpec("bulk.times", {"time": "timestamp_ntz"}, day_of="time")
    )
    table.bulk_load(df)
    assert_same_rows(table.read(), df)
    assert len(table.read().inputFiles()) == len(table.days()) == n_files


def test_append_is_idempotent_per_load_id(spark, history):
    for load_id in ("run:1/a", "run:2", "run:1/a"):
        history.append(quotes(spark, quote(None, at(0))), load_id)
    assert history.read().filter("coin_id IS NULL").count() == 2


def test_restore_keeps_rolled_back_version_readable(spark, history):
    rolled_back = history.rewrite(None, doubled)
    assert history.restore(1).number == 3
    assert_same_rows(select_prices(spark.table("silver.coins_markets")), INITIAL_ROWS)
    assert_same_rows(
        select_prices(history.read(at=rolled_back)),
        [("a", at(0), 2.0), ("b", at(1), 4.0)],
    )


def test_rolled_back_load_can_be_reapplied_exactly_once(spark, history):
    def load_and_count():
        history.append(quotes(spark, quote(None, at(0))), "load")
        return history.read().filter("coin_id IS NULL").count()

    assert load_and_count() == 1
    history.restore(1)
    assert [load_and_count(), load_and_count()] == [1, 1]
    history.restore(2)
    assert load_and_count() == 1


@pytest.mark.parametrize(
    "spec", [HISTORY_TABLE, PLAIN_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_catalog_reads_succeed_during_concurrent_commits(spark, lake, spec):
    table = lake.table(spec)
    done = Event()
    seen = set()
    table.replace(quotes(spark, *(quote(*row) for row in INITIAL_ROWS)))

    def read():
        while not done.is_set():
            seen.add(
                tuple(
                    sorted(
                        row.current_price for row in spark.table(spec.name).collect()
                    )
                )
            )

    def write():
        try:
            for _ in range(6):
                table.rewrite(None, doubled)
        finally:
            done.set()

    run_together(spark, write, read, read, read)
    assert {len(prices) for prices in seen} == {2}
    assert spec.plain or all(second == 2 * first for first, second in seen)
    assert_same_rows(
        select_prices(spark.table(spec.name)), [("a", at(0), 64.0), ("b", at(1), 128.0)]
    )


@pytest.mark.parametrize(
    "spec", [HISTORY_TABLE, PLAIN_SPEC], ids=lambda spec: spec.name
)
def test_commit_registers_only_changed_partitions(spark, lake, monkeypatch, spec):
    table = lake.table(spec)
    table.replace(quotes(spark, *(quote("a", at(day)) for day in range(30))))
    monkeypatch.setattr(spark, "sql", sql_spy := Mock(wraps=spark.sql))
    table.rewrite([day_partition(3)], doubled)
    assert (
        sum(call.args[0].count("PARTITION (") for call in sql_spy.call_args_list) == 1
    )
    table.rewrite([day_partition(4)], lambda df: df.limit(0))
    assert spark.table(spec.name).agg(F.count("*"), F.sum("current_price")).first() == (
        29,
        30.0,
    )
    assert table.read(at=table.version(1)).count() == 30


def test_temp_lake_cannot_replace_catalog_tables_of_persistent_lake(spark, history):
    with pytest.raises(ValueError, match="belongs to a lake"):
        create_temp_lake(spark, quotes(spark, quote("other", at(0))))
    assert_same_rows(select_prices(spark.table("silver.coins_markets")), INITIAL_ROWS)


def test_rewrite_drops_empty_partition(history):
    history.rewrite([day_partition(0)], lambda df: df.filter("coin_id <> 'a'"))
    assert history.days() == [day_partition(1)]


def test_added_columns_read_as_null_in_older_files(spark, history):
    history.add_columns({"supply": "double"})
    history.append(quotes(spark, quote("c", at(0))).withColumn("supply", F.lit(5.0)))
    history.append(quotes(spark, quote("d", at(0))))
    result_df = spark.table("silver.coins_markets").select("coin_id", "supply")
    assert_same_rows(result_df, [("a", None), ("b", None), ("c", 5.0), ("d", None)])
    assert "supply" not in history.read(at=history.version(1)).columns
    with pytest.raises(ValueError, match="type"):
        history.add_columns({"supply": "string"})


def test_managed_table_with_same_name_is_not_dropped(spark, lake):
    spark.sql("CREATE SCHEMA IF NOT EXISTS owned")
    spark.range(3).write.saveAsTable("owned.numbers")
    with pytest.raises(ValueError, match="managed"):
        lake.table(TableSpec("owned.numbers", {"id": "bigint"})).replace(spark.range(1))
    assert spark.table("owned.numbers").count() == 3


@pytest.mark.usefixtures("lake")
def test_root_path_supports_special_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's 100% é"))
    lake.history.append(quotes(spark, quote(*INITIAL_ROWS[0])), load="first")
    assert_same_rows(select_prices(lake.history.read()), INITIAL_ROWS[:1])
    assert_same_rows(
        select_prices(spark.table("silver.coins_markets")), INITIAL_ROWS[:1]
    )
