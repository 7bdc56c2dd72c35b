"""Coin identity: ticker and name history, ticker collisions and id lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import timestamp_literal
from quotelake.functions.values import normalize_label
from quotelake.lake import create_temp_lake
from quotelake.operators.components import connected_components
from quotelake.operators.groups import max_row_per_key, prefilter_latest_records
from quotelake.operators.joins import null_safe_join
from quotelake.operators.ranks import with_row_number
from quotelake.operators.sequences import (
    find_constant_runs,
    with_lag_and_lead,
    with_running_aggregates,
)
from quotelake.operators.slices import slice_skewed_keys
from quotelake.schemas import QUOTE_KEY
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet
from quotelake.sources.versions import TableSpec

COIN_IDENTITIES = TableSpec(
    "{target}_gold.coin_identities",
    {
        "coin_id": "string",
        "version": "int",
        "symbol": "string",
        "name": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)


def build_identity_versions(quotes: DataFrame) -> DataFrame:
    """Build an SCD type 2 dimension: one row per coin and period of unchanged ticker and name."""
    named_quotes = quotes.dropna(subset=["coin_id", "symbol", "name"])
    labelled = named_quotes.select(
        *QUOTE_KEY, "page_number", F.struct("symbol", "name").alias("label")
    )
    labels = max_row_per_key(labelled, QUOTE_KEY, ["page_number", "label"])
    sliced = slice_skewed_keys(labels, ["coin_id"], "ingestion_ts", like=quotes)
    runs = checkpoint_to_parquet(
        find_constant_runs(sliced, ["coin_id"], "ingestion_ts", "label")
    )

    # A name that changes on every quote has as many runs as quotes, so keep the runs sliced too.
    runs_with_next = with_lag_and_lead(runs, ["coin_id"], "first_ts", ["first_ts"])
    return with_running_aggregates(
        runs_with_next, ["coin_id"], ["first_ts"], version=(F.sum, F.lit(1))
    ).select(
        "coin_id",
        F.col("version").cast("int"),
        "label.*",
        F.col("first_ts").alias("valid_from"),
        F.col("next.first_ts").alias("valid_to"),
    )


def find_shared_tickers(quotes: DataFrame) -> DataFrame:
    """Return coins that share their latest ticker, ranked by market cap within each ticker."""
    order_columns = ["ingestion_ts", "page_number", "market_cap", "symbol"]
    with_symbol = quotes.dropna(subset=["coin_id", "symbol"]).select(
        "coin_id", *order_columns
    )
    coins = (
        max_row_per_key(
            prefilter_latest_records(with_symbol, *QUOTE_KEY),
            ["coin_id"],
            order_columns,
        )
        .select("coin_id", normalize_label("symbol").alias("ticker"), "market_cap")
        .filter(F.col("ticker") != "")
    )
    market_cap_desc = [F.desc_nulls_last("market_cap"), "coin_id"]
    ranked = with_row_number(coins, ["ticker"], market_cap_desc, "preference")
    ticker_counts = ranked.groupBy("ticker").agg(F.count("*").alias("claimants"))
    collisions = null_safe_join(
        ranked, ticker_counts.filter(F.col("claimants") > 1), ["ticker"]
    )
    return collisions.select(
        "coin_id", "ticker", "market_cap", "claimants", "preference"
    )


def resolve_id_lineages(quotes: DataFrame) -> DataFrame:
    """Group the ids that ever shared a ticker and name, directly or transitively.

    Each id is linked only to the smallest id with the same label, so the number of edges grows
    linearly with the number of ids that share a label.
    """
    observations = checkpoint_to_parquet(
        quotes.filter(F.col("coin_id").isNotNull())
        .groupBy("coin_id", "symbol", "name")
        .agg(
            F.min("ingestion_ts").alias("first_ts"),
            F.max("ingestion_ts").alias("last_ts"),
        )
    )
    label_columns = ["symbol", "name"]
    labels = observations.select(
        "coin_id", *(normalize_label(column).alias(column) for column in label_columns)
    )
    labels = labels.filter((F.col("symbol") != "") & (F.col("name") != ""))
    min_ids = labels.groupBy(*label_columns).agg(F.min("coin_id").alias("hub"))
    components = connected_components(
        null_safe_join(labels, min_ids, label_columns).select("coin_id", "hub")
    )

    coins = observations.groupBy("coin_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    members = coins.join(
        components, F.col("coin_id") == F.col("node"), "left"
    ).withColumn("lineage", F.coalesce("root", "coin_id"))
    last_ts_desc = timestamp_literal(datetime.max) - F.col("last_ts")
    lineages = members.groupBy("lineage").agg(
        F.min_by("coin_id", F.struct("first_ts", "coin_id")).alias("first_id"),
        F.min_by("coin_id", F.struct(last_ts_desc, "coin_id")).alias("current_id"),
        F.count("*").alias("members"),
    )
    enriched = null_safe_join(members, lineages, ["lineage"])
    return enriched.select("coin_id", "first_id", "current_id", "members")


def coin_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coin dimension from the full history and read it back."""
    table = create_temp_lake(spark).table(COIN_IDENTITIES)
    table.replace(build_identity_versions(read_quotes(spark, data_dir)))
    return table.read()


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker collisions as of the end of the history."""
    return find_shared_tickers(read_quotes(spark, data_dir))


def coin_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of every id in the history."""
    return resolve_id_lineages(read_quotes(spark, data_dir))
