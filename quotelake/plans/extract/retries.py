"""Report whether fetch retries succeeded and how much delay they added."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import seconds_between
from quotelake.plans.extract.landing import LANDED, assess_runs, get_run_outcomes
from quotelake.sources.inputs import read_fetch_log


def summarize_retries(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize the tries of each scheduled run.

    `delay_seconds` is the time from the first try to the first one that landed, or null if none
    did. `landed_tries` greater than 1 means that the run landed multiple batches.
    """
    tries = get_run_outcomes(
        assess_runs(runs, responses), "run_id", "try_number", "started_at"
    )
    has_landed = F.col("outcome") == LANDED
    try_order = F.struct("try_number", "extract_id")
    delay = seconds_between(
        F.min("started_at"), F.min(F.when(has_landed, F.col("started_at")))
    )
    return tries.groupBy("run_id").agg(
        F.count("*").alias("tries"),
        F.count_if(has_landed).alias("landed_tries"),
        F.min_by("outcome", try_order).alias("first_outcome"),
        F.max_by("outcome", try_order).alias("last_outcome"),
        F.floor(delay).cast("bigint").alias("delay_seconds"),
    )


def extract_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry summary for every scheduled run in the request log."""
    return summarize_retries(*read_fetch_log(spark, data_dir))
