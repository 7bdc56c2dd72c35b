"""Read input tables from a directory containing one Parquet dataset per table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas

INPUT_TABLES = {
    "coins_markets": schemas.QUOTE,
    "stg_coins_markets": schemas.QUOTE,
    "bronze_pages": {**schemas.ENVELOPE, "landed_at": "timestamp_ntz"},
    "extract_runs": schemas.EXTRACT_RUN,
    "api_responses": schemas.API_RESPONSE,
    "coin_changes": schemas.COIN_CHANGE,
    "quote_lookups": schemas.QUOTE_LOOKUP,
}


def input_location(data_dir: str, table_name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    reader = spark.read.schema(schemas.to_ddl(INPUT_TABLES[table_name]))
    return reader.parquet(input_location(data_dir, table_name))


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously loaded quotes."""
    return read_input(spark, data_dir, "coins_markets")


def read_staged_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed quotes staged for merging."""
    return read_input(spark, data_dir, "stg_coins_markets")


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw page envelopes landed in the bronze layer."""
    return read_input(spark, data_dir, "bronze_pages")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed for the history table."""
    return read_input(spark, data_dir, "coin_changes")


def read_fetch_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the extract runs and their API responses."""
    return read_input(spark, data_dir, "extract_runs"), read_input(
        spark, data_dir, "api_responses"
    )
