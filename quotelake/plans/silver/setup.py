"""Set up a lake: smoke-test the storage and catalog, and create the silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.lake import HISTORY_TABLE, Lake, create_temp_lake
from quotelake.sources.catalog import create_external_table, quote_text
from quotelake.sources.files import Folder
from quotelake.sources.inputs import read_input, read_quotes, read_staged_quotes
from quotelake.sources.scratch import create_scratch_folder, checkpoint_to_parquet
from quotelake.sources.staging import STAGING_TABLE

CHECK_SCHEMA = "test_schema"
CHECK_TABLE = f"{CHECK_SCHEMA}.storage_check"
CHECK_COLUMNS = {"id": "int", "message": "string"}

# Inserted one at a time. The duplicate row verifies that inserts append rather than upsert.
CHECK_ROWS = ((1, "manual check"), (2, "scheduled check"), (2, "scheduled check"))


def create_silver_tables(
    lake: Lake, quotes: DataFrame | None = None, staged: DataFrame | None = None
) -> None:
    """Create the history and staging tables, optionally with initial data.

    `quotes` is bulk loaded only once per lake, so setup is safe to rerun.
    """
    if quotes is None:
        lake.history.declare()
    else:
        lake.history.bulk_load(quotes, load="bulk-load")
    if staged is None:
        lake.staging.expose_nothing()
    else:
        lake.staging.replace(staged)


def check_storage(
    spark: SparkSession, location: str, extra_rows: DataFrame | None = None
) -> DataFrame:
    """Recreate `test_schema`, append to an external table at `location` and read it by name.

    Inserts `CHECK_ROWS`, then the optional `extra_rows` (id, message) to verify that executors
    can also write to the location.
    """
    spark.sql(f"DROP SCHEMA IF EXISTS {CHECK_SCHEMA} CASCADE")
    schema_folder = quote_text(create_scratch_folder(spark, "schema"))
    spark.sql(f"CREATE SCHEMA {CHECK_SCHEMA} LOCATION {schema_folder}")
    create_external_table(
        spark, CHECK_TABLE, CHECK_COLUMNS, Folder.at(spark, location).url
    )
    for row in CHECK_ROWS:
        spark.sql(f"INSERT INTO {CHECK_TABLE} VALUES (?, ?)", args=list(row))
    if extra_rows is not None:
        extra_rows.write.insertInto(CHECK_TABLE)
    return spark.table(CHECK_TABLE)


def _summarize_table_by_day(spark: SparkSession, table: str) -> DataFrame:
    table_name = F.lit(table.rpartition(".")[2]).alias("table_name")
    return (
        spark.table(table)
        .select(table_name, ingestion_date(), "ingestion_ts")
        .groupBy("table_name", "ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ingestion_ts").alias("batches"),
            F.min("ingestion_ts").alias("first_ts"),
            F.max("ingestion_ts").alias("last_ts"),
        )
    )


def silver_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both silver tables, then read them via the catalog and summarize by day."""
    quotes = read_quotes(spark, data_dir)
    staged = read_staged_quotes(spark, data_dir)
    create_silver_tables(create_temp_lake(spark), quotes, staged)
    # Materialize now: the table names may point to other locations by the time the result is read.
    return checkpoint_to_parquet(
        _summarize_table_by_day(spark, HISTORY_TABLE.name).unionByName(
            _summarize_table_by_day(spark, STAGING_TABLE)
        )
    )


def external_table_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the storage check, using the extract runs to test executor writes."""
    runs = read_input(spark, data_dir, "extract_runs").select("try_number", "run_id")
    return check_storage(spark, create_scratch_folder(spark, "storage-check"), runs)
