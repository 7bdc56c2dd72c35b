"""Row-level diffs between two versions of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import create_temp_lake
from quotelake.plans.silver.merge import merge_into_history
from quotelake.sources.inputs import read_quotes, read_staged_quotes
from quotelake.sources.tables import Table
from quotelake.sources.versions import Version


def diff_versions(
    table: Table, old_version: Version, new_version: Version
) -> DataFrame:
    """Return each distinct `added` or `removed` row, with the number of occurrences in `copies`.

    An update appears as one removal and one addition. Unchanged date partitions are not read.
    """
    changed_days = new_version.days_unlike(old_version)
    new_rows = table.read(changed_days, new_version).withColumn("balance", F.lit(1))
    old_rows = table.read(changed_days, old_version).withColumn("balance", F.lit(-1))
    all_rows = new_rows.unionByName(old_rows, allowMissingColumns=True)

    columns = all_rows.drop("balance").columns
    count_delta = F.col("balance")
    net_changes = (
        all_rows.groupBy(columns)
        .agg(F.sum(count_delta).alias("balance"))
        .filter(count_delta != 0)
    )
    change_type = F.when(count_delta > 0, "added").otherwise("removed")
    return net_changes.select(
        *columns, change_type.alias("change"), F.abs(count_delta).alias("copies")
    )


def silver_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged quotes into the history table and return the row-level changes."""
    history = create_temp_lake(spark, read_quotes(spark, data_dir)).history
    initial_version = history.version()
    merge_into_history(history, read_staged_quotes(spark, data_dir))
    return diff_versions(history, initial_version, history.version())
