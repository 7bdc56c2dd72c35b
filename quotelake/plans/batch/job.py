"""The four stages of the batch job: extract, transform, load and build models."""

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import DEFAULT_TARGET, Lake, create_temp_lake
from quotelake.plans.batch.journal import RunJournal
from quotelake.plans.bronze.pages import deduplicate_raw_quotes
from quotelake.plans.bronze.screening import validate_and_log_rejections
from quotelake.plans.extract.landing import assess_runs, land_runs
from quotelake.plans.gold.models import DAILY, run_models
from quotelake.plans.silver.merge import merge_into_history
from quotelake.sources.inputs import read_fetch_log, read_quotes
from quotelake.sources.scratch import releasing_stashes
from quotelake.sources.staging import StagingArea, read_staging_folder

# Merges staged quotes under a load ID and returns one row per held-back batch, if any.
MergeStrategy = Callable[[Lake, DataFrame, str], DataFrame | None]


class RunSummary(NamedTuple):
    """A run's rejected file and held batch counts, changed days and built models."""

    rejected_files: int
    held_batches: int
    days: list[str]
    models: list[str]


def merge_all(lake: Lake, staged: DataFrame, load: str | None = None) -> None:
    """Merge all staged batches, keeping the most recently fetched quote on conflict.

    If `load` is already committed to the history table, its staged rows are not read again.
    """
    if lake.history.version_of(load):
        lake.history.declare()
    else:
        merge_into_history(lake.history, staged, load)


def run_batch(
    lake: Lake,
    journal: RunJournal,
    extract: Callable[[], list[str]],
    target: str = DEFAULT_TARGET,
    build_models: Callable[[Lake, str], list[str]] = run_models,
    merge: MergeStrategy = merge_all,
) -> RunSummary:
    """Process the raw folders landed by `extract` through staging and the history table to gold.

    Each stage passes only its output location to the next. A restarted run resumes after its last
    completed stage, or after the extract if its load was rolled back. The merge is tagged with the
    run ID, so it is applied to the history table exactly once. With `refresh_models` as
    `build_models`, stages read only the days affected by the batch.
    """
    run_id = journal.run_id
    staging = lake.new_staging()
    rollback_count = lake.history.times_undone(run_id)

    def run_stage(name: str, stage_fn: Callable[[], Any]) -> Any:
        with releasing_stashes():
            return journal.run(
                f"{name}-{rollback_count}" if rollback_count else name, stage_fn
            )

    raw_paths = journal.run("extract", extract)
    transform_result = run_stage(
        "transform", lambda: _transform(lake, raw_paths, staging, run_id)
    )
    load_result = run_stage(
        "load", lambda: _load(lake, transform_result["location"], merge, run_id)
    )
    staging.release()
    models = run_stage("models", lambda: build_models(lake, target))
    return RunSummary(
        transform_result["rejected_files"],
        load_result["held_batches"],
        load_result["days"],
        models,
    )


def merge_files(
    lake: Lake, paths: Sequence[str], load: str, merge: MergeStrategy = merge_all
) -> RunSummary:
    """Run only the load stage, on typed quotes that another job has written as Parquet."""
    staging = lake.new_staging()
    staging.replace_from_files(paths)
    with releasing_stashes():
        load_result = _load(lake, staging.folder.url, merge, load)
    staging.release()
    return RunSummary(0, load_result["held_batches"], load_result["days"], [])


def _transform(
    lake: Lake, raw_paths: Sequence[str], staging: StagingArea, run_id: str
) -> dict[str, Any]:
    validation_result = validate_and_log_rejections(
        lake, lake.bronze.read(raw_paths), run_id
    )
    staging.replace(deduplicate_raw_quotes(validation_result.quotes))
    return {
        "location": staging.folder.url,
        "rejected_files": validation_result.rejected.count(),
    }


def _load(lake: Lake, staged: str, merge: MergeStrategy, load: str) -> dict[str, Any]:
    held_batches_df = merge(lake, read_staging_folder(lake.spark, staged), load)
    version = lake.history.version_of(load)
    return {
        "location": lake.history.folder.url,
        "days": version.days_unlike(lake.history.version(version.number - 1)),
        "held_batches": 0 if held_batches_df is None else held_batches_df.count(),
    }


def market_batch_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job over the full request log and return the daily gold table."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    runs = assess_runs(*read_fetch_log(spark, data_dir))
    journal = RunJournal(lake, "fetch-log", retry_delay=0)
    run_batch(lake, journal, lambda: land_runs(lake, runs, journal.run_id))
    return lake.table(DAILY).read()
