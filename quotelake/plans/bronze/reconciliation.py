"""Reconcile landed bronze batches against the loaded silver history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.calendars import filter_to_matching_days
from quotelake.operators.joins import null_safe_join
from quotelake.plans.bronze.screening import validate_files
from quotelake.sources.inputs import read_envelopes, read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet


def reconcile(raw_quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each raw batch's coins and prices with the history rows for the same timestamp.

    Both sides are unioned and aggregated by price, coin and batch, which avoids the fan-out that
    duplicate keys would cause in a join.
    """
    batches = checkpoint_to_parquet(raw_quotes.select("ingestion_ts").distinct())
    pruned_history = filter_to_matching_days(history, batches, "ingestion_ts")
    loaded = null_safe_join(pruned_history, batches, ["ingestion_ts"], "left_semi")
    price_keys = ["ingestion_ts", "coin_id", "current_price"]
    combined = raw_quotes.select(*price_keys, F.lit(True).alias("raw")).unionByName(
        loaded.select(*price_keys, F.lit(False).alias("raw"))
    )

    in_raw, in_history = F.col("raw"), F.col("stored")
    prices = combined.groupBy(*price_keys).agg(
        F.bool_or(in_raw).alias("raw"), F.bool_or(~in_raw).alias("stored")
    )
    coins = prices.groupBy("ingestion_ts", "coin_id").agg(
        F.bool_or(in_raw).alias("raw"),
        F.bool_or(in_history).alias("stored"),
        F.bool_or(in_raw != in_history).alias("prices_differ"),
    )
    has_id = F.col("coin_id").isNotNull()
    status = (
        F.when(~F.bool_or(in_history), "not_loaded")
        .when(F.bool_or(has_id & F.col("prices_differ")), "differs")
        .otherwise("matches")
    )
    return coins.groupBy("ingestion_ts").agg(
        F.count_if(has_id & in_raw).alias("raw_coins"),
        F.count_if(has_id & ~in_history).alias("missing_coins"),
        F.count_if(has_id & ~in_raw).alias("extra_coins"),
        F.count_if(has_id & in_raw & in_history & F.col("prices_differ")).alias(
            "changed_coins"
        ),
        status.alias("status"),
    )


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all valid raw files against the history."""
    raw_quotes = validate_files(read_envelopes(spark, data_dir)).quotes
    return reconcile(raw_quotes, read_quotes(spark, data_dir))
