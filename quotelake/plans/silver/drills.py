"""Demonstrate safe replays, concurrent loads and rollbacks on a copy of the history table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.lake import create_temp_lake
from quotelake.plans.silver.merge import merge_into_history, prepare_merge
from quotelake.session import run_together
from quotelake.sources.inputs import read_quotes, read_staged_quotes


def compute_batch_totals(quotes: DataFrame) -> DataFrame:
    """Compute control totals per batch to detect missing or duplicated rows."""
    return quotes.groupBy("ingestion_ts").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("coin_id").isNull()).alias("null_id_rows"),
        F.sum("total_volume").alias("total_volume"),
    )


def merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged quotes twice and return the daily totals after each pass.

    The merge is idempotent for rows with a coin ID. Rows with a null ID never match and are inserted
    again, which is why the batch job also assigns each merge a load name.
    """
    history = create_temp_lake(spark, read_quotes(spark, data_dir)).history
    snapshots = []
    for pass_number in (1, 2):
        merge_into_history(history, read_staged_quotes(spark, data_dir))
        snapshots.append(history.read().withColumn("pass", F.lit(pass_number)))
    has_id = F.col("coin_id").isNotNull()
    return (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("pass", ingestion_date())
        .agg(
            F.count_if(has_id).alias("keyed_rows"),
            F.sum(F.when(has_id, F.col("total_volume"))).alias("keyed_volume"),
            F.count_if(~has_id).alias("null_id_rows"),
        )
    )


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged batches across two concurrent merges and return the totals per batch.

    Both merges start from the same table version. The second commit detects a conflict on its date
    partitions and retries its merge on top of the first.
    """
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    staged = read_staged_quotes(spark, data_dir)
    in_first_run = F.second("ingestion_ts") % 2 == 0
    first_staged = lake.new_staging().replace(staged.filter(in_first_run))
    second_staged = lake.new_staging().replace(staged.filter(~in_first_run))
    prepared_merges = run_together(
        spark,
        lambda: prepare_merge(lake.history, first_staged),
        lambda: prepare_merge(lake.history, second_staged),
    )
    for run, prepared_merge in enumerate(prepared_merges):
        lake.history.commit(prepared_merge, load=f"run-{run}")
    return compute_batch_totals(lake.history.read())


def silver_version_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, merge and roll back, then return the daily totals for each of the three versions."""
    history = create_temp_lake(spark, read_quotes(spark, data_dir)).history
    initial_version = history.version()
    merge_into_history(history, read_staged_quotes(spark, data_dir))
    restored_version = history.restore(initial_version.number)
    snapshots = (
        history.read(at=history.version(version_number)).withColumn(
            "version", F.lit(version_number)
        )
        for version_number in range(initial_version.number, restored_version.number + 1)
    )
    return (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("version", ingestion_date())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ingestion_ts").alias("batches"),
            F.sum("total_volume").alias("total_volume"),
        )
    )
