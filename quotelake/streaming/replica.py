"""Maintain a replica from a CDC stream with duplicate and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.lake import Lake, create_temp_lake
from quotelake.plans.silver.changes import deciding_changes, is_delete
from quotelake.schemas import QUOTE
from quotelake.sources.inputs import read_changes
from quotelake.sources.versions import TableSpec
from quotelake.streaming.runner import merge_into_partitions, replay, start

# Deletes are kept as tombstones so that an older, late-arriving insert cannot restore the key.
REPLICA = TableSpec(
    "live.replica",
    {**QUOTE, "change_id": "bigint", "op": "string"},
    day_of="ingestion_ts",
)


def follow_changes(
    lake: Lake, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the change with the highest log position for each key."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        merge_into_partitions(
            lake.table(REPLICA), deciding_changes(batch_df), deciding_changes, load_id
        )

    return start(lake, "replica", changes, process_batch, every)


def read_replica(lake: Lake) -> DataFrame:
    """Return the non-deleted rows, each with the `change_id` that last modified it."""
    return lake.table(REPLICA).read().filter(~is_delete()).drop("op")


def stream_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed as a stream and return the replica."""
    lake = create_temp_lake(spark)
    replay(lake, read_changes(spark, data_dir), follow_changes)
    return read_replica(lake)
