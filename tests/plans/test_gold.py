"""Tests for gold model publishing and parity between incremental refreshes and full rebuilds."""

import pytest

from quotelake import Lake
from quotelake.plans.gold import models
from quotelake.plans.gold.models import DAILY, LATEST, register_lake, run_models
from quotelake.plans.gold.questions import run_read_only_query
from quotelake.plans.gold.refresh import refresh_models
from quotelake.plans.silver.changes import apply_changes, deciding_changes
from tests.builders import (
    at,
    change,
    changes,
    day_partition,
    select_prices,
    quote,
    quotes,
)
from tests.comparison import assert_same_rows, file_scans, get_physical_plan


@pytest.fixture
def built(spark, lake):
    rows = [
        quote(coin_id, at(day), day + 1.0)
        for coin_id in ("a", "b", None)
        for day in range(3)
    ]
    lake.history.append(
        quotes(spark, *rows, quote("brief", at(2)), quote("old", at(0)))
    )
    run_models(lake)
    return lake


def test_date_filter_on_view_prunes_partitions(spark, built):
    single_day_df = spark.table("dev_staging.stg_coins").filter(
        f"ingestion_date = '{day_partition(1)}'"
    )
    assert "PartitionFilters: [isnotnull(ingestion_date" in get_physical_plan(
        single_day_df
    )
    assert single_day_df.count() == 3


def test_rebuild_scans_history_twice_and_keeps_edge_case_rows(spark, lake):
    tied_rows = [quote("a", at(1), 9.0), *[quote("a", at(1), None, page_number=2)] * 2]
    null_id_rows = [quote(None, at(0), 2.0), quote(None, at(0.5), 4.0)]
    lake.history.append(quotes(spark, quote("a", at(0)), *tied_rows, *null_id_rows))
    with file_scans(spark) as count_scans:
        run_models(lake)
    assert_same_rows(
        lake.table(DAILY).read().select("coin_id", "avg_price", "total_volume"),
        [("a", 1.0, 10.0), ("a", 9.0, 30.0), (None, 3.0, 20.0)],
    )
    assert_same_rows(
        select_prices(lake.table(LATEST).read()),
        [("a", at(1), None), (None, at(0.5), 4.0)],
    )
    assert count_scans(lake.history.spec.name) == 2


def test_concurrent_delete_during_rebuild_does_not_drop_coin(spark, lake, monkeypatch):
    lake.history.append(quotes(spark, quote("a", at(0), 1.0), quote("a", at(1), 2.0)))
    original_run_together = models.run_together

    def delete_partition_then_run(*args):
        lake.history.rewrite([day_partition(1)], lambda df: df.limit(0))
        return original_run_together(*args)

    monkeypatch.setattr(models, "run_together", delete_partition_then_run)
    run_models(lake)
    assert_same_rows(select_prices(lake.table(LATEST).read()), [("a", at(0), 1.0)])


def test_refresh_matches_rebuild_after_cdc_and_rollback(spark, built):
    def assert_refresh_equals_rebuild():
        refresh_models(built, "dev")
        run_models(built, "prod")
        for model in (DAILY, LATEST):
            assert_same_rows(
                built.table(model, "dev").read(), built.table(model, "prod").read()
            )

    changes_df = changes(
        spark,
        change(1, "D", quote("a", at(2))),
        change(2, "U", quote("b", at(2), 0.5, market_cap=1.0)),
        change(3, "D", quote("brief", at(2))),
        change(4, "I", quote("new", at(5))),
    )
    apply_changes(built.history, deciding_changes(changes_df))
    assert_refresh_equals_rebuild()
    daily = built.table(DAILY)
    assert daily.version().days_unlike(daily.version(1)) == [
        day_partition(2),
        day_partition(5),
    ]

    built.history.restore(1)
    assert_refresh_equals_rebuild()


def test_refresh_after_load_reads_only_new_partition(spark, built, tmp_path):
    # Corrupt the existing files so that any job reading these partitions fails.
    for file in (tmp_path / "lake" / "tables" / "silver.coins_markets").rglob(
        "*.parquet"
    ):
        file.write_text("unreadable")
    built.history.append(quotes(spark, quote("a", at(3), 9.0)))
    for _ in range(2):
        refresh_models(built)
    latest_df = select_prices(
        spark.table("dev_gold.coins_latest").filter("coin_id IN ('a', 'b')")
    )
    assert_same_rows(latest_df, [("a", at(3), 9.0), ("b", at(2), 3.0)])
    assert spark.table("dev_gold.coins_daily").count() == 12


def test_register_lake_repopulates_empty_catalog(spark, built):
    for schema in ("silver", "dev_staging", "dev_gold"):
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
    register_lake(Lake(spark, built.root.url))
    query = (
        "SELECT count(*) FROM coins_latest JOIN dev_staging.stg_coins USING (coin_id)"
    )
    assert run_read_only_query(spark, query, schema="dev_gold").first()[0] == 8
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE dev_gold.coins_latest SELECT * FROM dev_gold.coins_latest LIMIT 0",
        "WITH old AS (FROM dev_gold.coins_latest) INSERT INTO dev_gold.coins_latest TABLE old",
        "/* SELECT */ DROP TABLE dev_gold.coins_latest",
        "EXECUTE IMMEDIATE 'DROP TABLE dev_gold.coins_latest'",
    ],
)
def test_read_only_query_rejects_writes(spark, built, statement):
    with pytest.raises(ValueError, match="only a query"):
        run_read_only_query(spark, statement)
    assert (
        run_read_only_query(spark, "SELECT * FROM dev_gold.coins_latest;").count() == 5
    )
    assert run_read_only_query(spark, "show tables", schema="dev_gold").count() == 2


def test_rejects_invalid_target_name(lake):
    with pytest.raises(ValueError, match="lower-case identifier"):
        run_models(lake, "../prod")
