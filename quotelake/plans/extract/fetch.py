"""The extract stage of a live run: fetch one batch, log its requests and land it."""

import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import timestamp_literal
from quotelake.lake import Lake
from quotelake.plans.extract.landing import assess_runs, land_runs, get_run_outcomes
from quotelake.schemas import API_RESPONSE, EXTRACT_RUN
from quotelake.sources.market_api import PAGES, PAUSE_SECONDS, Transport, fetch_runs
from quotelake.sources.versions import TableSpec

# These two tables form the request log that the other jobs in this package report on.
EXTRACT_RUNS = TableSpec("audit.extract_runs", EXTRACT_RUN, appendable=True)
API_RESPONSES = TableSpec(
    "audit.api_responses",
    API_RESPONSE,
    day_of="requested_at",
    day_column="request_date",
    appendable=True,
)


class FetchFailed(Exception):
    """Raised when a page could not be fetched, so none of the batch was landed."""


def fetch_and_land(
    lake: Lake,
    transport: Transport,
    run_id: str,
    source: str,
    pause: float = PAUSE_SECONDS,
    pages: Sequence[int] = PAGES,
) -> list[str]:
    """Try once to fetch and land a run's batch, and return the landed folder.

    Each try is stamped with its own start time because it fetches the market data at that time.
    """
    previous_tries = (
        lake.table(EXTRACT_RUNS).read().filter(F.col("run_id") == run_id).count()
    )
    run = _create_extract_run(lake, run_id, previous_tries + 1, source)
    lake.table(EXTRACT_RUNS).append(run)
    responses = fetch_runs(run, transport, pause, pages, connections=1)
    lake.table(API_RESPONSES).append(responses)

    assessed_runs = assess_runs(run, responses, pages)
    locations = land_runs(lake, assessed_runs, landing=f"{run_id}-{previous_tries + 1}")
    if not locations:
        failure = get_run_outcomes(assessed_runs).first()
        error_detail = (
            f", status {failure.status_code}: {failure.message}"
            if failure.status_code
            else ""
        )
        raise FetchFailed(
            f"{failure.outcome} on page {failure.failed_page}{error_detail}"
        )
    return locations


def _create_extract_run(
    lake: Lake, run_id: str, try_number: int, source: str
) -> DataFrame:
    return lake.spark.range(1).select(
        F.lit(time.time_ns()).alias("extract_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(try_number).alias("try_number"),
        timestamp_literal(datetime.now(UTC)).alias("started_at"),
        F.lit(source).alias("source"),
    )
