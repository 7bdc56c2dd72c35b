"""Export quotes as page envelopes that another lake's loader can replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import format_iso_timestamp, ingestion_date
from quotelake.functions.values import is_finite
from quotelake.lake import create_temp_lake
from quotelake.plans.bronze.file_names import build_file_key
from quotelake.plans.bronze.pages import NUMBER_KEYS, TEXT_KEYS
from quotelake.sources.inputs import read_quotes


def quotes_to_envelopes(quotes: DataFrame, run_id: str = "export") -> DataFrame:
    """Serialize each fetched page's quotes into one envelope, sorted by market cap descending.

    Each page is a single output value, so its quotes must be collected into an array. The source
    limits pages to 250 quotes. Nulls are written explicitly because the loader rejects missing keys.
    """
    coin = F.struct(
        *(F.col(column).alias(key) for key, column in TEXT_KEYS.items()),
        *(F.when(is_finite(key), F.col(key)).alias(key) for key in NUMBER_KEYS),
    )
    coin_with_sort_key = F.struct(coin["market_cap"].alias("size"), coin.alias("coin"))
    sorted_coins = F.sort_array(F.collect_list(coin_with_sort_key), asc=False)["coin"]
    # Range-partition by time so that each task writes to only one or two date partitions. With hash
    # partitioning, every task would write a file to every date partition.
    page_key = ["ingestion_ts", "source", "page_number"]
    pages = (
        quotes.repartitionByRange(*page_key)
        .groupBy(*page_key)
        .agg(sorted_coins.alias("coins"))
    )
    return pages.select(
        build_file_key(F.col("ingestion_ts"), F.lit(run_id)).alias("file_key"),
        "page_number",
        format_iso_timestamp(F.col("ingestion_ts")).alias("ingestion_ts"),
        "source",
        F.to_json("coins", {"ignoreNullFields": "false"}).alias("data"),
        ingestion_date(),
    )


def silver_export_as_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as raw files and read the envelopes back."""
    bronze_store = create_temp_lake(spark).bronze
    envelopes = bronze_store.read(
        bronze_store.land(quotes_to_envelopes(read_quotes(spark, data_dir)), "export")
    )
    quote_count = F.json_array_length("data").cast("bigint").alias("quotes")
    return envelopes.select(
        "ingestion_ts", "source", "page_number", quote_count, "data"
    )
