"""Report on the source API's throttling, errors and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.joins import null_safe_join
from quotelake.operators.ranks import integer_percentiles
from quotelake.schemas import REQUEST_KEY
from quotelake.sources.inputs import read_fetch_log
from quotelake.sources.market_api import FIRST_ERROR_STATUS
from quotelake.sources.scratch import checkpoint_to_parquet

TOO_MANY_REQUESTS = 429


def build_throttling_report(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count requests by outcome and compute exact p50 and p95 latency, per day and source."""
    keys = ["request_date", "source"]
    status = F.col("status_code")
    request_date = F.col("requested_at").cast("date").alias("request_date")
    requests = (
        responses.select(*REQUEST_KEY, request_date, "status_code", "elapsed_ms")
        .distinct()
        .join(runs.select("extract_id", "source"), "extract_id", "left")
    )
    counters = {
        "requests": F.lit(True),
        "throttled": status == TOO_MANY_REQUESTS,
        "other_errors": (status >= FIRST_ERROR_STATUS) & (status != TOO_MANY_REQUESTS),
        "unanswered": status.isNull(),
        "retries": F.col("attempt") > 1,
    }
    histogram = checkpoint_to_parquet(
        requests.groupBy(*keys, "elapsed_ms").agg(
            *(F.count_if(condition).alias(name) for name, condition in counters.items())
        )
    )
    totals = histogram.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counters)
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95}
    latencies = integer_percentiles(
        histogram, keys, "elapsed_ms", "requests", percentiles
    )
    return null_safe_join(totals, latencies, keys, "left")


def api_throttling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the throttling report for the full request log."""
    return build_throttling_report(*read_fetch_log(spark, data_dir))
