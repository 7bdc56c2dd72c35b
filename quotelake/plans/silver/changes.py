"""Apply a CDC feed of inserts, updates and deletes to the history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import create_temp_lake
from quotelake.operators.groups import max_row_per_key
from quotelake.operators.merge import delete_and_insert
from quotelake.schemas import QUOTE, QUOTE_KEY
from quotelake.sources.inputs import read_changes, read_quotes
from quotelake.sources.tables import Table

INSERT, UPDATE, DELETE = "I", "U", "D"


def is_delete() -> Column:
    """Check whether a change is a delete."""
    return F.col("op") == DELETE


def is_valid_change() -> Column:
    """Check for a supported operation and a non-null key, excluding rows such as heartbeats."""
    has_key = F.col("coin_id").isNotNull() & F.col("ingestion_ts").isNotNull()
    return F.col("op").isin(INSERT, UPDATE, DELETE) & has_key


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each key.

    Changes are ordered by log position because the producer's clock can be off by hours.
    """
    valid_changes = changes.filter(is_valid_change()).select(*QUOTE, "change_id", "op")
    return max_row_per_key(valid_changes, QUOTE_KEY, ["change_id"])


def with_changes(quotes: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Remove all rows for deleted keys and upsert exactly one row for every other changed key."""
    upserts = latest_changes.filter(~is_delete()).select(*QUOTE)
    return delete_and_insert(quotes, latest_changes.select(*QUOTE_KEY), upserts)


def apply_changes(history: Table, latest_changes: DataFrame) -> None:
    """Apply the output of `deciding_changes` to the affected date partitions in one commit.

    This operation is idempotent.
    """
    history.rewrite(
        history.days_of(latest_changes),
        lambda stored: with_changes(stored, latest_changes),
    )


def cdc_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full CDC feed and return the updated history table."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    apply_changes(lake.history, deciding_changes(read_changes(spark, data_dir)))
    return lake.history.read()
