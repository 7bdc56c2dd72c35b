"""Spark session setup and execution helpers."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE split partitions skewed by hot join keys or dates, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small cached micro-batches, regardless of the shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A raw page can reach 150 kB, so the default batch size of 4096 would exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resources to `spark-submit` or `settings`.

    Jobs produce the same results in any other session and never modify its configuration.
    """
    builder = SparkSession.builder.appName("quotelake")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
