"""Recovery drill on a copy of the history table: an interrupted run loses or duplicates no data."""

from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import Lake, create_temp_lake
from quotelake.plans.batch.job import run_batch
from quotelake.plans.batch.journal import RunJournal
from quotelake.plans.bronze.file_names import with_folder_date
from quotelake.plans.silver.drills import compute_batch_totals
from quotelake.sources.inputs import read_envelopes, read_quotes


class SimulatedFailure(Exception):
    """Raised to interrupt a run deliberately during a recovery drill."""


class FaultInjectingJournal(RunJournal):
    """Fails a run at the worst-case point: after a stage completes but before it is recorded."""

    def __init__(self, lake: Lake, run_id: str, stage: str):
        super().__init__(lake, run_id, retry_delay=0)
        self._stage = stage

    def record(self, stage: str, output: Any) -> None:
        if stage == self._stage:
            raise SimulatedFailure(stage)
        super().record(stage, output)


def batch_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load of all raw files after its merge, resume it and return per-batch totals."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    run_id = "raw-import"

    def extract() -> list[str]:
        return lake.bronze.land(
            with_folder_date(read_envelopes(spark, data_dir)), run_id
        )

    with suppress(SimulatedFailure):
        run_batch(lake, FaultInjectingJournal(lake, run_id, stage="load"), extract)

    reopened_lake = Lake(spark, lake.root.url)
    run_batch(reopened_lake, RunJournal(reopened_lake, run_id, retry_delay=0), extract)
    return compute_batch_totals(reopened_lake.history.read())
