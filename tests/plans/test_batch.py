"""Test the batch job from fetch to gold, with failures, restarts and mocked API responses."""

from unittest.mock import Mock

import pytest

from quotelake import Lake
from quotelake.plans.batch.job import merge_all, run_batch
from quotelake.plans.batch.journal import RunJournal
from quotelake.plans.batch.recovery import FaultInjectingJournal, SimulatedFailure
from quotelake.plans.bronze.screening import REJECTED_FILES
from quotelake.plans.extract.fetch import (
    API_RESPONSES,
    EXTRACT_RUNS,
    FetchFailed,
    fetch_and_land,
)
from quotelake.plans.extract.landing import FAILED_RUNS, assess_runs, land_runs
from quotelake.plans.gold.models import DAILY
from quotelake.schemas import API_RESPONSE, EXTRACT_RUN
from tests.builders import at, coin, make_dataframe, page, quote, quotes, response, run
from tests.comparison import assert_same_rows, file_scans


def test_stage_is_attempted_up_to_three_times_and_skipped_once_complete(lake):
    journal = RunJournal(lake, "manual:1", retry_delay=0)
    assert journal.run("flaky", Mock(side_effect=[OSError, OSError, ["output"]])) == [
        "output"
    ]
    assert RunJournal(lake, "manual:1").run("flaky", Mock(return_value="other")) == [
        "output"
    ]

    failing_stage = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        journal.run("hopeless", failing_stage)
    assert failing_stage.call_count == 3


def test_recovers_from_failure_at_each_stage_without_data_loss_or_duplicates(
    spark, lake
):
    bodies = {1: page(coin("a", 2.0), coin(None)), 2: page({"id": "partial"}), 3: "[]"}
    runs_df = make_dataframe(spark, EXTRACT_RUN, (run(key, at(key)) for key in bodies))
    responses = [
        response(key, page_number, 1, 200, bodies[key])
        for key in bodies
        for page_number in (1, 2, 3)
    ]
    assessed_runs = assess_runs(runs_df, make_dataframe(spark, API_RESPONSE, responses))
    extract = Mock(side_effect=lambda: land_runs(lake, assessed_runs, "r"))

    for stage in ("extract", "transform", "load", "models"):
        assert lake.table(DAILY).version().number == 0
        with pytest.raises(SimulatedFailure):
            run_batch(lake, FaultInjectingJournal(lake, "r", stage), extract)
    run_batch(Lake(spark, lake.root.url), RunJournal(lake, "r"), extract)

    assert extract.call_count == 2
    assert lake.history.version().number == 1
    assert_same_rows(
        spark.table("dev_gold.coins_daily").select(
            "coin_id", "avg_price", "total_volume"
        ),
        [("a", 2.0, 10.0), (None, 1.0, 30.0)],
    )
    assert_same_rows(lake.table(FAILED_RUNS).read(), [(3, "no_data", 1, None, None)])
    assert_same_rows(
        lake.table(REJECTED_FILES).read().drop("file_key"), [(2, "missing_key")]
    )


def test_repeated_load_does_not_scan_staging(spark, lake):
    staged = lake.staging.replace(quotes(spark, quote("a", at(0)), quote(None, at(0))))
    merge_all(lake, staged, "r")
    with file_scans(spark) as count_scans:
        merge_all(lake, staged, "r")
    assert count_scans("staging") == 0
    assert spark.table("silver.coins_markets").count() == 2


def test_failed_fetch_writes_no_bronze_rows_and_retry_uses_new_timestamp(lake):
    ok_response = (200, page(coin("a")))
    error_response = (429, '{"status": {"error_message": "slow down"}}')
    with pytest.raises(
        FetchFailed, match="http_error on page 2, status 429: slow down"
    ):
        fetch_and_land(
            lake,
            lambda _, n: error_response if n == 2 else ok_response,
            "r",
            "top",
            pause=0,
        )
    assert lake.bronze.read().isEmpty()

    landed = fetch_and_land(lake, lambda _, n: ok_response, "r", "top", pause=0)
    first_run, second_run = (
        lake.table(EXTRACT_RUNS).read().orderBy("try_number").collect()
    )
    assert (second_run.try_number, second_run.started_at > first_run.started_at) == (
        2,
        True,
    )
    assert lake.table(API_RESPONSES).read().count() == 4 + 3
    assert_same_rows(
        lake.bronze.read(landed).select("page_number", "ingestion_ts", "data"),
        [
            (page_number, second_run.started_at.isoformat(), ok_response[1])
            for page_number in (1, 2, 3)
        ],
    )
