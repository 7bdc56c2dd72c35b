"""Identify the runs that fetched all their pages, and land them as raw envelopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json_text import is_filled_container, is_json, parse_json_as
from quotelake.functions.times import format_iso_timestamp
from quotelake.lake import Lake, create_temp_lake
from quotelake.plans.bronze.file_names import build_file_key
from quotelake.sources.inputs import read_fetch_log
from quotelake.sources.market_api import ATTEMPTS, FIRST_ERROR_STATUS, PAGES
from quotelake.sources.scratch import cached
from quotelake.sources.versions import TableSpec

FAILED_RUNS = TableSpec(
    "audit.failed_runs",
    {
        "extract_id": "bigint",
        "outcome": "string",
        "failed_page": "int",
        "status_code": "int",
        "message": "string",
    },
    appendable=True,
)

LANDED = "landed"

# Fallback messages for error responses that have no message or cannot be parsed.
DEFAULT_ERROR_MESSAGE = "Unknown API error"
PARSE_ERROR_MESSAGE = "Failed to parse error response"


def assess_runs(
    runs: DataFrame, responses: DataFrame, pages: Sequence[int] = PAGES
) -> DataFrame:
    """Add each run's first `failure` in the request log, if any, and its response `bodies` by page.

    A page's result comes from its first attempt without an HTTP error status, or else from the last
    allowed attempt. Bodies are validated before the shuffle, and only those in use are shuffled.
    """
    status, body = F.col("status_code"), F.col("body")
    is_http_error = status >= FIRST_ERROR_STATUS
    failure = (
        F.when(status.isNull(), "transport_error")
        .when(is_http_error, "http_error")
        .when(~is_json(body), "bad_body")
        .when(~is_filled_container(body), "no_data")
    )
    attempt_result = F.struct(
        "attempt",
        failure.alias("failure"),
        F.when(is_http_error, status).alias("status_code"),
        F.when(is_http_error, _parse_error_message(body)).alias("message"),
    )
    terminal_attempts = (
        responses.filter(
            F.col("page_number").isin(*pages) & F.col("attempt").between(1, ATTEMPTS)
        )
        .filter(status.isNull() | ~is_http_error | (F.col("attempt") == ATTEMPTS))
        .withColumn("verdict", attempt_result)
    )

    def collect_by_page(column: str) -> Column:
        attempts = (
            F.when(F.col("page_number") == page, F.col("attempt")) for page in pages
        )
        values = F.array(*(F.min_by(column, attempt) for attempt in attempts))
        return F.map_from_arrays(F.lit(list(pages)), values)

    run_results = terminal_attempts.groupBy("extract_id").agg(
        collect_by_page("verdict").alias("verdicts"),
        collect_by_page("body").alias("bodies"),
    )
    first_failure = F.coalesce(*map(_page_failure, pages)).alias("failure")
    return runs.join(run_results, "extract_id", "left").select(
        *runs.columns, first_failure, "bodies"
    )


def get_run_outcomes(assessed_runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each run's outcome: `landed`, or the failed page and the failure reason."""
    return assessed_runs.select(
        "extract_id",
        *extra_columns,
        F.coalesce("failure.outcome", F.lit(LANDED)).alias("outcome"),
        "failure.failed_page",
        "failure.status_code",
        "failure.message",
    )


def build_run_envelopes(assessed_runs: DataFrame) -> DataFrame:
    """Build one envelope per page of each complete run, stamped with the run's start time."""
    started_at = F.col("started_at")
    return assessed_runs.filter(F.col("failure").isNull()).select(
        "extract_id",
        build_file_key(started_at, F.col("run_id")).alias("file_key"),
        format_iso_timestamp(started_at).alias("ingestion_ts"),
        "source",
        F.explode("bodies").alias("page_number", "data"),
        started_at.cast("date").alias("ingestion_date"),
    )


def land_runs(lake: Lake, assessed_runs: DataFrame, landing: str) -> list[str]:
    """Land the complete runs, log the failed ones, and return the landed folders."""
    with cached(assessed_runs):
        failed_runs = get_run_outcomes(assessed_runs).filter(F.col("outcome") != LANDED)
        lake.table(FAILED_RUNS).append(failed_runs, load=landing)
        return lake.bronze.land(build_run_envelopes(assessed_runs), landing)


def _page_failure(page: int) -> Column:
    page_result = F.col("verdicts")[page]
    outcome = F.when(page_result.isNull(), "incomplete").otherwise(
        page_result["failure"]
    )
    details = F.struct(
        outcome.alias("outcome"),
        F.lit(page).alias("failed_page"),
        page_result["status_code"].alias("status_code"),
        page_result["message"].alias("message"),
    )
    return F.when(outcome.isNotNull(), details)


def _parse_error_message(body: Column) -> Column:
    """Extract the message from a response body like `{"status": {"error_message": ...}}`."""
    fields = parse_json_as(body, "map<string,string>")
    status = parse_json_as(body, "struct<status:struct<error_message:variant>>")[
        "status"
    ]
    return (
        F.when(fields.isNull(), PARSE_ERROR_MESSAGE)
        .when(
            F.map_contains_key(fields, "status") & status.isNull(), PARSE_ERROR_MESSAGE
        )
        .when(status["error_message"].isNull(), DEFAULT_ERROR_MESSAGE)
        .otherwise(status["error_message"].cast("string"))
    )


def extract_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every fully fetched batch, and read its envelopes back from the landed folders."""
    lake = create_temp_lake(spark)
    locations = land_runs(
        lake, assess_runs(*read_fetch_log(spark, data_dir)), landing="fetch-log"
    )
    columns = [
        "extract_id",
        "page_number",
        "file_key",
        "ingestion_ts",
        "source",
        "data",
    ]
    return lake.bronze.read(locations).select(columns)


def extract_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every fetch run."""
    return get_run_outcomes(assess_runs(*read_fetch_log(spark, data_dir)))
