"""Build, parse and catalog file keys, the logical names of raw files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    seconds_between,
)
from quotelake.schemas import ENVELOPE
from quotelake.sources.inputs import read_envelopes

# A file key encodes the batch date, the batch timestamp to the second, and the run id.
_FILE_KEY_FORMAT = "Bronze/coins_markets/ingestion_date=%s/coins_markets_%s_%s.json"
_FILE_KEY_PATTERN = (
    r"(?s)\ABronze/coins_markets/ingestion_date=(\d{4}-\d\d-\d\d)"
    r"/coins_markets_(\d{8}T\d{6})_(.+)\.json\z"
)

LATE_AFTER_SECONDS = 3600


def build_file_key(batch_ts: Column, run_id: Column) -> Column:
    """Build the file key for a run's batch."""
    compact_time = F.translate(
        F.substring(format_iso_timestamp(batch_ts), 1, 19), "-:", ""
    )
    return F.format_string(
        _FILE_KEY_FORMAT, batch_ts.cast("date").cast("string"), compact_time, run_id
    )


def parse_file_key(file_key: Column) -> Column:
    """Parse a file key into `folder_date`, `name_ts` and `run_id`, or null if it is malformed."""
    date, time, run_id = (
        F.regexp_extract(file_key, _FILE_KEY_PATTERN, group) for group in (1, 2, 3)
    )
    folder_date = parse_iso_timestamp(F.concat(date, F.lit("T00:00:00"))).cast("date")
    name_ts = parse_iso_timestamp(
        F.regexp_replace(time, "(....)(..)(..T..)(..)(..)", "$1-$2-$3:$4:$5")
    )
    parts = [
        folder_date.alias("folder_date"),
        name_ts.alias("name_ts"),
        run_id.alias("run_id"),
    ]
    return F.when(folder_date.isNotNull() & name_ts.isNotNull(), F.struct(parts))


def with_folder_date(envelopes: DataFrame) -> DataFrame:
    """Prepare envelopes from another store for landing, preserving their original partition date."""
    partition_date = F.coalesce(
        parse_file_key(F.col("file_key"))["folder_date"],
        F.col("landed_at").cast("date"),
    )
    return envelopes.select(*ENVELOPE, partition_date.alias("ingestion_date"))


def build_file_catalog(envelopes: DataFrame) -> DataFrame:
    """Catalog the raw files and flag irregular, misfiled and late ones without reading payloads."""
    files = envelopes.groupBy("file_key").agg(
        F.min(parse_iso_timestamp(F.col("ingestion_ts"))).alias("batch_ts"),
        F.max("landed_at").alias("landed_at"),
    )
    parts = F.col("parts")
    batch_ts = F.col("batch_ts")
    delay = F.floor(seconds_between(batch_ts, F.col("landed_at"))).cast("bigint")
    status = (
        F.when(parts.isNull(), "irregular")
        .when(batch_ts.isNull(), "no_time")
        .when(
            F.col("file_key") != build_file_key(batch_ts, parts["run_id"]), "misfiled"
        )
        .when(delay > LATE_AFTER_SECONDS, "late")
        .otherwise("ok")
    )
    return files.withColumn("parts", parse_file_key(F.col("file_key"))).select(
        "file_key",
        "parts.*",
        "batch_ts",
        delay.alias("delay_seconds"),
        status.alias("status"),
    )


def bronze_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of all raw files."""
    return build_file_catalog(read_envelopes(spark, data_dir))
