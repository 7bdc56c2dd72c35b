"""End-to-end CLI tests for the lake lifecycle, using synthetic raw files and a mock API."""

import json
from pathlib import Path

import pandas as pd
import pytest

from quotelake import cli
from tests.builders import (
    at,
    change,
    changes,
    coin,
    day_partition,
    page,
    select_prices,
    quote,
    write_history,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(lake, capsys):
    """Run a CLI command against the test lake and return its stdout lines."""

    def run(command, *args):
        cli.main([command, lake.root.url, *map(str, args)])
        return capsys.readouterr().out.splitlines()

    return run


def write_raw_file(folder, *coins):
    envelope = {
        "page_number": 1,
        "ingestion_ts": at(0).isoformat(),
        "data": page(*coins),
    }
    (folder / "raw.json").write_text(json.dumps([envelope]))
    return folder / "raw.json"


def test_setup_apply_changes_load_and_restore(spark, tmp_path, run):
    def query_latest_prices(output_dir):
        query = "SELECT coin_id, current_price FROM coins_latest"
        run("sql", query, "--schema", "prod_gold", "--output", tmp_path / output_dir)
        return spark.read.parquet(str(tmp_path / output_dir))

    write_history(tmp_path, [quote("a", at(0), 1.0)])
    envelope = {
        "page_number": 1,
        "ingestion_ts": at(0.5).isoformat(),
        "data": page(coin("a", 2)),
    }
    (tmp_path / "raw.json").write_text(json.dumps([envelope]))
    changes(spark, change(1, "I", quote("b", at(1), 3.0))).write.parquet(
        str(tmp_path / "feed")
    )

    run("setup", "--quotes", tmp_path / "coins_markets.parquet")
    run("apply-changes", tmp_path / "feed")
    run(
        "load",
        tmp_path / "raw.json",
        "--run-id",
        "first",
        "--target",
        "prod",
        "--retry-delay",
        0,
    )
    assert_same_rows(query_latest_prices("loaded"), [("a", 2.0), ("b", 3.0)])
    assert run("versions") == [
        f"1 bulk-load {day_partition(0)}",
        f"2 - {day_partition(1)}",
        f"3 first {day_partition(0)}",
    ]

    run("compact")
    assert len(run("expired", "--keep", 1)) == 2
    run("restore", 1)
    run("models", "--target", "prod", "--full-refresh")
    assert_same_rows(query_latest_prices("restored"), [("a", 1.0)])


def test_fetched_batch_can_be_reloaded_from_raw_layer(lake, run, monkeypatch):
    bodies = {number: page(coin("slipping", number)) for number in range(1, 9)}
    monkeypatch.setattr(
        cli, "HttpTransport", lambda url: lambda _, number: (200, bodies[number])
    )
    no_delay_args = ["--pause", 0, "--retry-delay", 0]
    run(
        "fetch",
        "https://example.com/markets",
        "--run-id",
        "1",
        "--pages",
        4,
        *no_delay_args,
    )
    [fetched] = lake.history.read().collect()
    assert (fetched.current_price, fetched.page_number, fetched.source) == (
        4.0,
        4,
        "markets_top",
    )

    day = fetched.ingestion_ts.date()
    for command in (["backfill", day, day], ["follow"]):
        run("restore", 0)
        run(*command)
        assert lake.history.read().collect() == [fetched]


def test_backfill_includes_correction_from_another_partition(lake, tmp_path, run):
    for day, price in enumerate([1.0, 2.0]):
        folder = (
            tmp_path
            / "lake"
            / "bronze"
            / "coins_markets"
            / f"ingestion_date={day_partition(day)}"
        )
        folder.mkdir(parents=True)
        write_raw_file(folder, coin("a", price))
    run("backfill", day_partition(0), day_partition(0))
    assert_same_rows(select_prices(lake.history.read()), [("a", at(0), 2.0)])


def test_rolled_back_run_reloads_and_cleans_up_staging(spark, lake, tmp_path, run):
    load_args = [
        "load",
        write_raw_file(tmp_path, coin(None)),
        "--run-id",
        "1",
        "--retry-delay",
        0,
    ]
    scratch_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    run(*load_args)
    run("restore", 0)
    run("models")
    for _ in range(2):
        run(*load_args)
        assert (
            lake.history.read().count()
            == spark.table("dev_gold.coins_daily").count()
            == 1
        )
    assert spark.table("silver.stg_coins_markets").isEmpty()
    assert [path.name for path in (tmp_path / "lake" / "staging").rglob("*")] == [
        "empty"
    ]
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == scratch_before


def test_merge_preserves_microsecond_precision_from_pandas(lake, tmp_path, run):
    # This timestamp falls in a DST gap in the session time zone.
    ts = at(7, hours=2.5, microseconds=123_456)
    staged_pdf = pd.DataFrame([quote("a", ts, 2.0), quote(None, ts, None)])
    staged_pdf.astype({"ingestion_ts": "datetime64[ns]"}).to_parquet(
        tmp_path / "staged.parquet"
    )
    for _ in range(2):
        [summary] = run("merge", tmp_path / "staged.parquet", "--run-id", "1")
        assert json.loads(summary)["days"] == [day_partition(7)]
    assert_same_rows(
        select_prices(lake.history.read()), [("a", ts, 2.0), (None, ts, None)]
    )


def test_strict_and_gated_loads_exit_with_error_on_held_batch(lake, tmp_path, run):
    write_history(tmp_path, [quote("a", at(1), 1.0), quote("a", at(1), 2.0)])
    run("merge", tmp_path / "coins_markets.parquet", "--run-id", "1", "--mode", "gated")
    with pytest.raises(SystemExit, match="audit.ambiguous_batches"):
        run(
            "merge",
            tmp_path / "coins_markets.parquet",
            "--run-id",
            "2",
            "--mode",
            "strict",
        )
    with pytest.raises(SystemExit, match="audit.held_quotes"):
        run(
            "load",
            write_raw_file(tmp_path, coin("b", 0)),
            "--run-id",
            "3",
            "--mode",
            "gated",
        )
    assert_same_rows(select_prices(lake.history.read()), [("a", at(1), 2.0)])


def test_load_exits_with_error_on_rejected_file(tmp_path, run):
    (tmp_path / "raw.json").write_text("made-up damage")
    with pytest.raises(SystemExit, match="audit.rejected_files"):
        run("load", tmp_path / "raw.json", "--run-id", "first", "--retry-delay", 0)


def test_check_storage_preserves_external_files_when_recreating_schema(spark, tmp_path):
    for _ in range(2):
        cli.main(["check-storage", str(tmp_path / "check")])
    assert spark.table("test_schema.storage_check").count() == 6


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    cli.main(["queries"])
    assert "daily_candles: " in capsys.readouterr().out
    cli.main(
        ["query", "daily_candles", write_history(tmp_path, [quote("only-coin", at(0))])]
    )
    assert "only-coin" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", str(tmp_path)])
