"""Lenient validation of the raw layer: keep valid quotes and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json_text import parse_json_as
from quotelake.lake import Lake, create_temp_lake
from quotelake.plans.bronze.pages import (
    ENVELOPE_ERRORS,
    parse_pages,
    extract_valid_quotes,
)
from quotelake.sources.inputs import read_envelopes
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet
from quotelake.sources.versions import TableSpec

# `position` is 0 for a whole page. `raw` is the rejected page or element.
QUARANTINE = TableSpec(
    "audit.quarantine",
    {
        "file_key": "string",
        "page_number": "int",
        "position": "int",
        "reason": "string",
        "field": "string",
        "raw": "string",
    },
    appendable=True,
)


def get_rejected_pages(pages: DataFrame) -> DataFrame:
    """Build one quarantine row per page."""
    return pages.select(
        "file_key",
        "page_number",
        F.lit(0).alias("position"),
        F.col("fault").alias("reason"),
        F.lit(None).cast("string").alias("field"),
        "raw",
    )


def get_rejected_elements(pages: DataFrame) -> DataFrame:
    """Build one quarantine row per invalid element in the pages."""
    raw_elements = parse_json_as(F.col("raw"), "array<string>").alias("texts")
    elements = pages.select(
        "file_key", "page_number", F.inline(F.arrays_zip("coins", raw_elements))
    )
    return elements.filter(F.col("coins.flaw").isNotNull()).select(
        "file_key",
        "page_number",
        "coins.position",
        "coins.flaw.reason",
        "coins.flaw.field",
        F.coalesce("texts", F.lit("null")).alias("raw"),
    )


@releasing_stashes()
def salvage(lake: Lake, envelopes: DataFrame, load: str | None = None) -> DataFrame:
    """Quarantine invalid pages and elements, stage valid quotes and return the staging table."""
    pages = checkpoint_to_parquet(parse_pages(envelopes))
    has_envelope_error = F.col("fault").isin(*ENVELOPE_ERRORS)
    rejected = get_rejected_pages(pages.filter(has_envelope_error)).unionByName(
        get_rejected_elements(pages.filter(~has_envelope_error))
    )
    lake.table(QUARANTINE).append(rejected, load)
    return lake.staging.replace(extract_valid_quotes(pages))


def bronze_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw files with lenient validation and return the quarantined rows."""
    lake = create_temp_lake(spark)
    salvage(lake, read_envelopes(spark, data_dir))
    return lake.table(QUARANTINE).read().drop("raw")
