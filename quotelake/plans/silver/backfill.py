"""Backfill a date range from the bronze layer, replacing entire batches in the history table."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.groups import max_row_per_key
from quotelake.operators.joins import null_safe_join
from quotelake.operators.merge import delete_and_insert
from quotelake.plans.bronze.pages import FILE_ID_COLUMNS, deduplicate_raw_quotes
from quotelake.plans.bronze.screening import validate_and_log_rejections
from quotelake.plans.silver.scan import read_time_range
from quotelake.schemas import QUOTE
from quotelake.sources.inputs import read_envelopes, read_quotes
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet


@releasing_stashes()
def backfill(lake: Lake, envelopes: DataFrame, first_day: date, last_day: date) -> None:
    """Idempotently replace each batch in the date range with its latest valid raw file.

    Unlike a merge, this also deletes stored coins that are missing from the file. Batches without
    a valid file are left unchanged.
    """
    valid_quotes = validate_and_log_rejections(
        lake, _select_files_in_range(envelopes, first_day, last_day)
    ).quotes
    quotes_in_range = valid_quotes.filter(ingestion_date().between(first_day, last_day))
    join_keys = ["ingestion_ts", *FILE_ID_COLUMNS]
    latest_files = checkpoint_to_parquet(
        max_row_per_key(
            quotes_in_range.select(*join_keys), ["ingestion_ts"], FILE_ID_COLUMNS
        )
    )
    quotes = deduplicate_raw_quotes(
        null_safe_join(quotes_in_range, latest_files, join_keys, "left_semi")
    ).select(*QUOTE)

    batches = latest_files.select("ingestion_ts")
    days = lake.history.days_of(batches)
    lake.history.rewrite(
        days, lambda stored: delete_and_insert(stored, batches, quotes)
    )


def _select_files_in_range(
    envelopes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return all envelopes from files with a page in the date range, regardless of directory.

    Files are validated as a whole, so their out-of-range pages are also needed. Few files overlap
    the range only partially, which keeps the join for those pages small.
    """
    day = F.substring("ingestion_ts", 1, 10)
    is_in_range = day.between(first_day.isoformat(), last_day.isoformat()).eqNullSafe(
        True
    )
    files = envelopes.groupBy("file_key").agg(
        (F.max(is_in_range) != F.min(is_in_range)).alias("straddles")
    )
    partial_overlap_files = checkpoint_to_parquet(
        files.filter("straddles").select("file_key")
    )
    out_of_range_pages = null_safe_join(
        envelopes.filter(~is_in_range), partial_overlap_files, ["file_key"], "left_semi"
    )
    return envelopes.filter(is_in_range).unionByName(out_of_range_pages)


def silver_backfill_from_bronze(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 3, 20),
    last_day: date = date(2026, 3, 29),
) -> DataFrame:
    """Backfill an inclusive date range and return the history rows in that range."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    backfill(lake, read_envelopes(spark, data_dir), first_day, last_day)
    start = datetime.combine(first_day, time())
    last_day_start = datetime.combine(last_day, time())
    return read_time_range(lake.history, start, last_day_start + timedelta(days=1))
