"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.files import Folder, TemporaryFolder

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "stashes", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make an empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return _get_scratch_root(spark).temporary_child(f"quotelake-{purpose}").url


def is_scratch(location: str) -> bool:
    """Return whether `location` is within a folder created by `create_scratch_folder`."""
    return re.search(r"/quotelake-[\w-]+-[0-9a-f]{32}(/|$)", location) is not None


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in scratch storage and read it back.

    This truncates lineage like a regular checkpoint. It also enables column pruning and gives the
    planner accurate size statistics, so the result is broadcast in joins only if it is small.
    """
    return _checkpoint_to_parquet(_scoped_temp_folders.get(), rows)


@contextmanager
def releasing_stashes() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the Parquet checkpoints created in a block or decorated function when it exits.

    Yields a variant of `checkpoint_to_parquet` for results that must outlive the block.
    """
    outer_checkpoint = partial(_checkpoint_to_parquet, _scoped_temp_folders.get())
    temp_folders = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield outer_checkpoint
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _checkpoint_to_parquet(
    made: list[TemporaryFolder] | None, rows: DataFrame
) -> DataFrame:
    spark = rows.sparkSession
    folder = _get_scratch_root(spark).temporary_child("quotelake-stash")
    if made is not None:
        made.append(folder)
    rows.write.parquet((folder / "rows").url)
    return spark.read.schema(rows.schema).parquet((folder / "rows").url)


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"file:{tempfile.gettempdir()}"
    return Folder.at(spark, checkpoint_dir)
