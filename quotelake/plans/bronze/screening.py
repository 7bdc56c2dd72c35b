"""Strict validation of the raw layer: any error rejects the entire file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.joins import null_safe_join
from quotelake.plans.bronze.file_names import with_folder_date
from quotelake.plans.bronze.pages import (
    FILE_ID_COLUMNS,
    get_file_verdicts,
    parse_pages,
    extract_valid_quotes,
)
from quotelake.sources.inputs import read_envelopes
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet
from quotelake.sources.versions import TableSpec

REJECTED_FILES = TableSpec(
    "audit.rejected_files",
    {"extract_id": "bigint", "file_key": "string", "verdict": "string"},
    appendable=True,
)


class FileValidationResult(NamedTuple):
    """Quotes from the accepted files, and the rejected files with their verdicts."""

    quotes: DataFrame
    rejected: DataFrame


def validate_files(envelopes: DataFrame) -> FileValidationResult:
    """Parse envelopes once and separate fully valid files from rejected ones."""
    pages = checkpoint_to_parquet(parse_pages(envelopes).drop("raw"))
    is_valid = F.col("fault").isNull()
    # Checkpoint so Spark knows its size and can broadcast it when small, avoiding a page shuffle.
    rejected = checkpoint_to_parquet(
        get_file_verdicts(pages.filter(~is_valid)).select(*REJECTED_FILES.columns)
    )
    accepted = null_safe_join(
        pages.filter(is_valid),
        rejected.select(*FILE_ID_COLUMNS),
        FILE_ID_COLUMNS,
        "left_anti",
    )
    return FileValidationResult(extract_valid_quotes(accepted), rejected)


def validate_and_log_rejections(
    lake: Lake, envelopes: DataFrame, load_id: str | None = None
) -> FileValidationResult:
    """Screen files for a load, and enter the rejected ones in `audit.rejected_files`."""
    validation = validate_files(envelopes)
    lake.table(REJECTED_FILES).append(validation.rejected, load_id)
    return validation


def bronze_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the envelopes as raw files, stage the quotes from valid files and read them back."""
    lake = create_temp_lake(spark)
    locations = lake.bronze.land(
        with_folder_date(read_envelopes(spark, data_dir)), "import"
    )
    with releasing_stashes():
        validation = validate_and_log_rejections(lake, lake.bronze.read(locations))
        return lake.staging.replace(validation.quotes)
