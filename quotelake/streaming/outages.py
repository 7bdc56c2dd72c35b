"""Detect source API outages by sessionizing failed requests per status code."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.joins import null_safe_join
from quotelake.operators.sessions import with_session
from quotelake.schemas import API_RESPONSE, REQUEST_KEY
from quotelake.sources.inputs import read_input
from quotelake.sources.market_api import FIRST_ERROR_STATUS
from quotelake.sources.scratch import cached
from quotelake.sources.versions import TableSpec
from quotelake.streaming.runner import replay, start

MAX_GAP_SECONDS = 600

# Status code reported for requests that received no response.
NO_RESPONSE_STATUS = 0

FAILED_REQUESTS = TableSpec(
    "live.failed_requests",
    {
        name: API_RESPONSE[name]
        for name in (*REQUEST_KEY, "requested_at", "status_code")
    },
    day_of="requested_at",
    day_column="request_date",
    appendable=True,
)

# The session gap limits each status code to 144 outages per day, so this table stays small.
OUTAGES = TableSpec(
    "live.api_outages",
    {
        "status_code": "int",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "requests": "bigint",
        "extracts": "bigint",
    },
)


def sessionize_outages(failures: DataFrame) -> DataFrame:
    """Deduplicate failed requests and group them into outages."""
    return (
        with_session(
            failures.distinct(), ["status_code"], "requested_at", MAX_GAP_SECONDS
        )
        .groupBy("status_code", "first_at", "last_at")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("extract_id").alias("extracts"),
        )
    )


def follow_outages(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming failures to a log and recompute outages in the affected time ranges."""
    failure_log = lake.table(FAILED_REQUESTS)
    outages = lake.table(OUTAGES)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        failure_log.append(batch_df, load_id)
        with cached(_get_affected_ranges(batch_df, outages.read())) as ranges:
            dates = F.sequence(F.col("since").cast("date"), F.col("until").cast("date"))
            days = failure_log.days_of(
                ranges.select(F.explode(dates).alias("requested_at"))
            )
            flagged = _mark_affected(failure_log.read(days), "requested_at", ranges)
            updated = sessionize_outages(
                flagged.filter("affected").select(*FAILED_REQUESTS.columns)
            )

            def replace_affected_outages(existing: DataFrame) -> DataFrame:
                unaffected = _mark_affected(existing, "first_at", ranges).filter(
                    ~F.col("affected")
                )
                return unaffected.select(*OUTAGES.columns).unionByName(updated)

            outages.rewrite(None, replace_affected_outages, load_id)

    status = F.col("status_code")
    failures = responses.filter(status.isNull() | (status >= FIRST_ERROR_STATUS))
    failures = failures.fillna({"status_code": NO_RESPONSE_STATUS}).select(
        *FAILED_REQUESTS.columns
    )
    return start(lake, "outages", failures, process_batch, every)


def _get_affected_ranges(failures: DataFrame, outages: DataFrame) -> DataFrame:
    """Return a time range per status covering new failures and the outages they may merge with."""
    ranges = failures.groupBy("status_code").agg(
        F.min("requested_at").alias("since"), F.max("requested_at").alias("until")
    )
    max_gap = F.lit(timedelta(seconds=MAX_GAP_SECONDS))
    is_within_gap = (F.col("last_at") >= F.col("since") - max_gap) & (
        F.col("first_at") <= F.col("until") + max_gap
    )
    affected_outages = null_safe_join(outages, ranges, ["status_code"]).filter(
        is_within_gap
    )
    return (
        ranges.union(affected_outages.select("status_code", "first_at", "last_at"))
        .groupBy("status_code")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )


def _mark_affected(df: DataFrame, time_col: str, ranges: DataFrame) -> DataFrame:
    is_in_range = F.col(time_col).between(F.col("since"), F.col("until"))
    joined = null_safe_join(df, ranges, ["status_code"], "left")
    return joined.withColumn("affected", is_in_range.eqNullSafe(True))


def stream_api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log as a stream and return the outages."""
    lake = create_temp_lake(spark)
    replay(
        lake, read_input(spark, data_dir, "api_responses").drop("body"), follow_outages
    )
    return lake.table(OUTAGES).read()
