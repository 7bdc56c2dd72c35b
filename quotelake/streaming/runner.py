"""Helpers for starting streaming jobs and replaying stored tables through them."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.lake import Lake
from quotelake.sources.raw import MICRO_BATCH_BYTES
from quotelake.sources.scratch import cached, releasing_stashes, create_scratch_folder
from quotelake.sources.tables import Table

# Takes the lake and a streaming DataFrame, and starts a query that processes all available data.
Job = Callable[[Lake, DataFrame], StreamingQuery]


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and a load ID that is stable across replays.

    With a trigger interval such as `every="1 minute"`, the query keeps running. Otherwise it stops
    after processing all available data. Either way it resumes from the lake's checkpoint for
    `name`. Batch IDs restart at 0 with a new checkpoint, so the load ID includes the query ID.
    """
    checkpoint = lake.root / "checkpoints" / name

    def process_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        with releasing_stashes():
            process_batch(batch_df, f"{name}-{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_with_load_id)
        .option("checkpointLocation", checkpoint.url)
        .trigger(**trigger)
        .start()
    )


def require_same_stream(table: Table, load_id: str) -> None:
    """Raise if a non-empty table was not last written by this stream, to avoid double counting."""
    version = table.version()
    if (
        version.writes
        and (version.load or "").rpartition("-")[0] != load_id.rpartition("-")[0]
    ):
        raise RuntimeError(
            f"{table.spec.name} was filled under another checkpoint, so rows could count twice:"
            " bring that checkpoint back, or restore version 0 of the table to rebuild it"
        )


def merge_into_partitions(
    table: Table, df: DataFrame, combine: Callable[[DataFrame], DataFrame], load_id: str
) -> None:
    """Rewrite affected partitions by applying `combine` to the union of existing and new rows."""
    with cached(df):
        days = table.days_of(df)
        table.rewrite(
            days,
            lambda existing: combine(existing.select(df.columns).union(df)),
            load_id,
        )


def split_into_deliveries(df: DataFrame, num_deliveries: int = 2) -> list[DataFrame]:
    """Split rows by hash so that the deliveries simulate late, out-of-order data."""
    bucket = F.pmod(F.xxhash64(*df.columns), num_deliveries)
    return [df.filter(bucket == index) for index in range(num_deliveries)]


def replay(
    lake: Lake, df: DataFrame, job: Job, max_bytes: int = MICRO_BATCH_BYTES
) -> None:
    """Replay a static DataFrame as a file stream, restarting the job for each delivery."""
    input_dir = create_scratch_folder(lake.spark, "inbox")
    reader = lake.spark.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", max_bytes
    )
    for delivery in split_into_deliveries(df):
        delivery.write.mode("append").parquet(input_dir)
        job(lake, reader.parquet(input_dir)).awaitTermination()
