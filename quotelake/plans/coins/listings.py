"""Track coin listing changes between consecutive observed days. Days without data are skipped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.lake import create_temp_lake
from quotelake.operators.calendars import build_observed_calendar
from quotelake.operators.groups import max_row_per_key
from quotelake.plans.market.prices import coin_daily_window
from quotelake.plans.silver.changes import DELETE, INSERT, UPDATE
from quotelake.schemas import COIN, COIN_DAY, QUOTE, QUOTE_PRECEDENCE
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet
from quotelake.sources.versions import TableSpec

SNAPSHOT_CHANGES = TableSpec(
    "{target}_gold.coin_snapshot_changes",
    {"change_date": "date", "coin_id": "string", "op": "string", **COIN},
)


def diff_daily_snapshots(quotes: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive end-of-day snapshots."""
    dated = quotes.filter(F.col("coin_id").isNotNull()).select(*QUOTE, ingestion_date())
    latest_per_day = max_row_per_key(
        dated, COIN_DAY, ["ingestion_ts", *QUOTE_PRECEDENCE]
    )
    values = F.struct(*(name for name in COIN if name != "coin_id"))
    snapshots = checkpoint_to_parquet(
        latest_per_day.select(*COIN_DAY, values.alias("values"))
    )
    calendar = build_observed_calendar(snapshots, "ingestion_date")

    in_previous_snapshot = F.lag("ingestion_date").over(coin_daily_window()) == F.col(
        "previous_day"
    )
    remains_listed = (
        F.lead("ingestion_date").over(coin_daily_window()).eqNullSafe(F.col("next_day"))
    )
    has_changed = F.lag("values").over(coin_daily_window()) != F.col("values")
    upsert_op = F.when(in_previous_snapshot, F.when(has_changed, UPDATE)).otherwise(
        INSERT
    )
    changes = F.array(
        F.struct(
            F.col("ingestion_date").alias("change_date"),
            upsert_op.alias("op"),
            "values",
        ),
        F.struct(
            F.col("next_day").alias("change_date"),
            F.when(~remains_listed, DELETE).alias("op"),
            F.lit(None).alias("values"),
        ),
    )
    return (
        snapshots.join(calendar, "ingestion_date")
        .select("coin_id", changes.alias("changes"))
        .select("coin_id", F.inline("changes"))
        .filter(F.col("op").isNotNull())
        .select("change_date", "coin_id", "op", "values.*")
    )


def find_listing_periods(quotes: DataFrame) -> DataFrame:
    """Find the periods of consecutive observed days each coin was listed (gaps and islands)."""
    coin_days = checkpoint_to_parquet(
        quotes.select("coin_id", ingestion_date()).distinct()
    )
    calendar = build_observed_calendar(coin_days, "ingestion_date")
    days_missed = F.col("day_index") - F.row_number().over(coin_daily_window())
    periods = (
        coin_days.filter(F.col("coin_id").isNotNull())
        .join(calendar, "ingestion_date")
        .withColumn("days_missed", days_missed)
        .groupBy("coin_id", "days_missed")
        .agg(
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            F.count("*").alias("days"),
            F.bool_or(F.col("next_day").isNull()).alias("ongoing"),
        )
    )
    period_number = F.row_number().over(
        Window.partitionBy("coin_id").orderBy("first_date")
    )
    numbered = periods.withColumn("spell", period_number)
    return numbered.select(
        "coin_id", "spell", "first_date", "last_date", "days", "ongoing"
    )


def coin_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily change feed for the full history and read it back."""
    table = create_temp_lake(spark).table(SNAPSHOT_CHANGES)
    table.replace(diff_daily_snapshots(read_quotes(spark, data_dir)))
    return table.read()


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing periods of every coin in the history."""
    return find_listing_periods(read_quotes(spark, data_dir))
