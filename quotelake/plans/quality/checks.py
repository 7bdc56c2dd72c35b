"""Data quality checks on the quote history: daily rules, batch audits and source freshness."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date, seconds_between
from quotelake.functions.values import is_positive
from quotelake.operators.sessions import build_sessions
from quotelake.schemas import QUOTE_KEY
from quotelake.sources.inputs import read_quotes
from quotelake.sources.market_api import PAGES


def row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    return {
        "coin_id_not_null": F.col("coin_id").isNull(),
        "symbol_not_null": F.col("symbol").isNull(),
        "name_not_null": F.col("name").isNull(),
        "price_not_null": F.col("current_price").isNull(),
        "price_positive": ~is_positive("current_price"),
        "amounts_not_negative": (F.col("market_cap") < 0) | (F.col("total_volume") < 0),
        "page_in_range": ~F.col("page_number").isin(*PAGES),
    }


def run_daily_checks(quotes: DataFrame) -> DataFrame:
    """Count daily `row_checks` and key uniqueness failures in a single scan."""
    checks = row_checks()
    key_counts = quotes.groupBy(*QUOTE_KEY).agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    is_duplicate = F.col("coin_id").isNotNull() & (F.col("rows") > 1)
    daily_counts = key_counts.groupBy(ingestion_date()).agg(
        F.sum("rows").alias("row_count"),
        *(F.sum(name).alias(name) for name in checks),
        F.sum(F.when(is_duplicate, F.col("rows")).otherwise(0)).alias("key_unique"),
    )
    results = daily_counts.unpivot(
        ["ingestion_date", "row_count"], None, "check_name", "failures"
    )
    passed = (F.col("failures") == 0).alias("passed")
    return results.select(
        "ingestion_date", "check_name", "row_count", "failures", passed
    )


def audit_batches(quotes: DataFrame) -> DataFrame:
    """Report each batch's size and count coins that span pages or have conflicting prices.

    Grouping sets aggregate by page and by coin in one scan, keeping even large batches distributed.
    """
    batch_key = ["ingestion_ts", "source"]
    grouping_sets = [[*batch_key, "page"], [*batch_key, "coin_id"]]
    group_stats = (
        quotes.withColumn("page", F.col("page_number"))
        .groupingSets(grouping_sets, *batch_key, "page", "coin_id")
        .agg(
            (F.grouping("page") == 0).alias("is_page"),
            F.count("*").alias("rows"),
            (F.min("page_number") < F.max("page_number")).alias("slipped"),
            (F.min("current_price") < F.max("current_price")).alias("conflicting"),
        )
    )
    is_page = F.col("is_page")
    is_coin = F.col("coin_id").isNotNull()
    row_count = F.col("rows")
    return group_stats.groupBy(*batch_key).agg(
        F.sum(F.when(is_page, row_count)).alias("row_count"),
        F.count_if(is_page).alias("pages"),
        F.max(F.when(is_page, row_count)).alias("largest_page"),
        F.sum(F.when(is_page | is_coin, 0).otherwise(row_count)).alias("null_id_rows"),
        F.count_if(is_coin).alias("coins"),
        F.count_if(is_coin & F.col("slipped")).alias("slipped_coins"),
        F.count_if(is_coin & F.col("conflicting")).alias("conflicting_coins"),
    )


def find_ingestion_gaps(
    quotes: DataFrame, threshold_seconds: int = 6 * 3600
) -> DataFrame:
    """Find each source's ingestion gaps longer than `threshold_seconds`.

    A gap is `ongoing` if the source has not resumed by the end of the history.
    """
    sessions = build_sessions(quotes, ["source"], "ingestion_ts", threshold_seconds)
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("source").orderBy("first_at")
    )
    history_end = quotes.agg(F.max("ingestion_ts")).scalar()
    gaps = sessions.withColumn("resumed_at", resumed_at).select(
        "source",
        F.col("last_at").alias("gap_start"),
        F.coalesce("resumed_at", history_end).alias("gap_end"),
        F.col("resumed_at").isNull().alias("ongoing"),
    )
    duration = seconds_between(F.col("gap_start"), F.col("gap_end"))
    gap_seconds = F.floor(duration).cast("bigint").alias("gap_seconds")
    long_gaps = gaps.filter(duration > threshold_seconds)
    return long_gaps.select("source", "gap_start", "gap_end", gap_seconds, "ongoing")


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily quality checks over the full history."""
    return run_daily_checks(read_quotes(spark, data_dir))


def batch_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every batch in the history."""
    return audit_batches(read_quotes(spark, data_dir))


def source_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than six hours in the full history."""
    return find_ingestion_gaps(read_quotes(spark, data_dir))
