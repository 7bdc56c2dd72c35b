"""Check whether a partitioned write can skip the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorted input yields at most (tasks + partition values) files. Allow up to this multiple of that.
FILE_COUNT_SLACK = 3


def is_clustered_by(df: DataFrame, partition_col: Column) -> bool:
    """Return whether writing by `partition_col` without a shuffle would produce few files.

    Expects a file-backed DataFrame, and costs a scan of that one column. Inputs too small to use
    all cores return False, since they are faster with a shuffle anyway.
    """
    task_count = df.rdd.getNumPartitions()
    if task_count < df.sparkSession.sparkContext.defaultParallelism:
        return False
    output_files = df.select(
        F.spark_partition_id(), partition_col.alias("value")
    ).distinct()
    file_count, value_count = output_files.agg(
        F.count("*"), F.count_distinct("value")
    ).first()
    return file_count <= FILE_COUNT_SLACK * (task_count + value_count)
