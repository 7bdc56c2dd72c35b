"""Incremental refresh of the gold tables, with cost proportional to the load, not the history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.lake import DEFAULT_TARGET, Lake, create_temp_lake
from quotelake.operators.joins import null_safe_join
from quotelake.plans.gold import models
from quotelake.plans.silver.changes import (
    apply_changes,
    deciding_changes,
    is_delete,
    with_changes,
)
from quotelake.plans.silver.merge import merge_into_history
from quotelake.schemas import QUOTE, QUOTE_KEY
from quotelake.session import run_together
from quotelake.sources.inputs import read_changes, read_quotes, read_staged_quotes
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet
from quotelake.sources.tables import Table, empty_dataframe
from quotelake.sources.versions import Version


def refresh_models(lake: Lake, target: str = DEFAULT_TARGET) -> list[str]:
    """Incrementally refresh a target's models and return their names.

    Each table records the history version it was built from, so only the days changed since that
    version are read, regardless of which job changed them. The result matches `run_models`.
    """
    lake.history.declare()
    models.build_staging_view(lake.spark, target)
    run_together(
        lake.spark,
        lambda: refresh_daily(lake, target),
        lambda: refresh_latest(lake, target),
    )
    return models.get_model_names(target)


def refresh_daily(lake: Lake, target: str = DEFAULT_TARGET) -> Table:
    """Overwrite the daily table's stale partitions, leaving all other files untouched.

    Each stale day is recomputed in full because a corrected quote can lower a maximum.
    """
    daily = lake.table(models.DAILY, target)
    version = lake.history.version()
    stale_days = _get_stale_days(daily, lake.history, version)
    recomputed = models.aggregate_daily_measures(
        lake.history.read(stale_days, version).select("*", ingestion_date())
    )
    daily.rewrite(stale_days, lambda _: recomputed, built_from=version.number)
    return daily


@releasing_stashes()
def refresh_latest(lake: Lake, target: str = DEFAULT_TARGET) -> Table:
    """Update the latest-quote table from the history's changed partitions.

    Other partitions are read only if a coin's latest quote was removed, and only for those coins.
    """
    latest = lake.table(models.LATEST, target)
    version = lake.history.version()
    stale_days = _get_stale_days(latest, lake.history, version)
    updates = models.get_latest_from_history(lake.history.read(stale_days, version))
    if stale_days is None:
        latest.replace(updates, version.number)
        return latest

    updates = checkpoint_to_parquet(updates)
    update_timestamps = updates.select(
        "coin_id", F.col("ingestion_ts").alias("recent_ts")
    )
    is_stale = ingestion_date().cast("string").isin(stale_days)
    is_deleted = F.col("recent_ts").isNull() | (
        F.col("recent_ts") < F.col("ingestion_ts")
    )

    def merge_updates(existing: DataFrame) -> DataFrame:
        affected = null_safe_join(
            existing.filter(is_stale), update_timestamps, ["coin_id"], "left"
        )
        fallback = _get_quotes_for_coins(
            affected.filter(is_deleted), lake.history.read(at=version)
        )
        candidates = existing.filter(~is_stale).unionByName(updates)
        return models.get_latest_quotes(
            fallback.unionByName(candidates, allowMissingColumns=True)
        )

    latest.rewrite(None, merge_updates, built_from=version.number)
    return latest


def apply_changes_to_latest(
    latest: Table, net_changes: DataFrame, history: DataFrame
) -> None:
    """Update the latest-quote table directly from a change feed.

    Most coins need only the existing rows and the changes. `history`, which may already include
    the changes, is read only if a coin's latest quote was deleted, and only for those coins.
    """

    def merge_changes(existing: DataFrame) -> DataFrame:
        deleted_keys = net_changes.filter(is_delete()).select(*QUOTE_KEY)
        fallback = _get_quotes_for_coins(
            null_safe_join(existing, deleted_keys, QUOTE_KEY, "left_semi"), history
        )
        candidates = fallback.unionByName(existing, allowMissingColumns=True)
        return models.get_latest_quotes(with_changes(candidates, net_changes))

    latest.rewrite(None, merge_changes)


def _get_stale_days(
    model: Table, history: Table, current_version: Version
) -> Collection[str] | None:
    """Return the days changed since the model was built, or None if it needs a full rebuild."""
    built_from = model.version().built_from
    return (
        None
        if built_from is None
        else current_version.days_unlike(history.version(built_from))
    )


def _get_quotes_for_coins(coins: DataFrame, history: DataFrame) -> DataFrame:
    coin_ids = checkpoint_to_parquet(coins.select("coin_id"))
    if coin_ids.isEmpty():
        return empty_dataframe(history.sparkSession, QUOTE)
    return null_safe_join(history, coin_ids, ["coin_id"], "left_semi")


def gold_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table, refresh it after merging the staged quotes, and flag affected rows."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    refresh_daily(lake)
    staged = read_staged_quotes(spark, data_dir)
    merge_into_history(lake.history, staged)
    daily = refresh_daily(lake)

    affected_keys = staged.select(
        "coin_id", ingestion_date(), F.lit(True).alias("refreshed")
    ).distinct()
    flagged = null_safe_join(
        daily.read(), affected_keys, ["coin_id", "ingestion_date"], "left"
    )
    return flagged.fillna({"refreshed": False})


def gold_latest_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-quote table, apply the change feed to it, and read it back."""
    models.register_source(spark, data_dir)
    latest = models.build_latest(create_temp_lake(spark))
    net_changes = checkpoint_to_parquet(deciding_changes(read_changes(spark, data_dir)))
    apply_changes_to_latest(latest, net_changes, read_quotes(spark, data_dir))
    return latest.read()


def gold_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both gold tables once after a merge and a change feed, and summarize each coin."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    refresh_models(lake)
    merge_into_history(lake.history, read_staged_quotes(spark, data_dir))
    apply_changes(lake.history, deciding_changes(read_changes(spark, data_dir)))
    refresh_models(lake)

    daily = lake.table(models.DAILY).read()
    latest = lake.table(models.LATEST).read()
    coin_stats = daily.groupBy("coin_id").agg(
        F.count("*").alias("days"), F.max("max_market_cap").alias("peak_market_cap")
    )
    return null_safe_join(
        latest.select(*QUOTE_KEY, "current_price"), coin_stats, ["coin_id"]
    )
