"""The staging view and the two gold tables, built per target such as dev or prod."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import (
    DEFAULT_TARGET,
    HISTORY_TABLE,
    Lake,
    resolve_catalog_name,
    create_temp_lake,
)
from quotelake.operators.groups import max_row_per_key, prefilter_latest_records
from quotelake.schemas import COIN, QUOTE, QUOTE_PRECEDENCE
from quotelake.session import run_together
from quotelake.sources.catalog import register_external_table, replace_view
from quotelake.sources.files import Folder
from quotelake.sources.inputs import input_location, read_quotes, read_staged_quotes
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet
from quotelake.sources.tables import Table
from quotelake.sources.versions import TableSpec

STAGING_VIEW = "{target}_staging.stg_coins"

DAILY = TableSpec(
    "{target}_gold.coins_daily",
    {
        "coin_id": "string",
        "ingestion_date": "date",
        "avg_price": "double",
        "max_market_cap": "double",
        "total_volume": "double",
    },
    day_of="ingestion_date",
    plain=True,
)

LATEST = TableSpec(
    "{target}_gold.coins_latest", {**COIN, "ingestion_ts": "timestamp_ntz"}
)


class DailySummary(NamedTuple):
    """Measures and the latest `ingestion_ts` per coin and day, with their source history."""

    rows: DataFrame
    history: DataFrame


def aggregate_daily_measures(dated_quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate mean price, max market cap, total volume and any `extra_aggs` per coin and day.

    Volume is summed across snapshots, so days with more batches report higher totals.
    """
    return dated_quotes.groupBy("coin_id", "ingestion_date").agg(
        F.avg("current_price").alias("avg_price"),
        F.max("market_cap").alias("max_market_cap"),
        F.sum("total_volume").alias("total_volume"),
        *extra_aggs,
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest row for each coin, without filling its nulls from older rows."""
    order_by = ["ingestion_ts", *QUOTE_PRECEDENCE]
    return max_row_per_key(quotes.select(*QUOTE), ["coin_id"], order_by).select(
        *LATEST.columns
    )


def get_latest_from_history(
    history: DataFrame, times: DataFrame | None = None
) -> DataFrame:
    """Apply `get_latest_quotes` after a prefilter, since nearly all history rows are superseded."""
    return get_latest_quotes(
        prefilter_latest_records(history, "coin_id", "ingestion_ts", times)
    )


def register_source(spark: SparkSession, data_dir: str) -> None:
    """Register a history stored outside a lake as an external table, without copying it."""
    location = Folder.at(spark, input_location(data_dir, "coins_markets"))
    register_external_table(spark, HISTORY_TABLE.name, QUOTE, location.url)


def build_staging_view(spark: SparkSession, target: str = DEFAULT_TARGET) -> DataFrame:
    """Create and return a view of the registered history table without its load metadata.

    If the history is partitioned by day, the view exposes the partition column as its date, so
    date filters benefit from partition pruning.
    """
    name = resolve_catalog_name(STAGING_VIEW, target)
    date_expr = HISTORY_TABLE.day_column
    if date_expr not in spark.table(HISTORY_TABLE.name).columns:
        date_expr = f"CAST({HISTORY_TABLE.day_of} AS DATE) AS {date_expr}"
    replace_view(
        spark,
        name,
        f"SELECT {', '.join(LATEST.columns)}, {date_expr} FROM {HISTORY_TABLE.name}",
    )
    return spark.table(name)


def build_daily(
    lake: Lake,
    target: str = DEFAULT_TARGET,
    built_from: int | None = None,
    summary: DailySummary | None = None,
) -> Table:
    """Fully rebuild the daily table from the staging view or its precomputed `summary`."""
    table = lake.table(DAILY, target)
    view_name = resolve_catalog_name(STAGING_VIEW, target)
    table.replace(
        (
            summary.rows
            if summary
            else aggregate_daily_measures(lake.spark.table(view_name))
        ),
        built_from,
    )
    return table


def build_latest(
    lake: Lake,
    target: str = DEFAULT_TARGET,
    built_from: int | None = None,
    summary: DailySummary | None = None,
) -> Table:
    """Fully rebuild the latest-quote table.

    Reads the history table directly because ties are broken by page number, which the view omits.
    Reuses the latest timestamps from `summary`, unless the history has changed since it was built.
    """
    table = lake.table(LATEST, target)
    history = lake.spark.table(HISTORY_TABLE.name)
    latest_timestamps = (
        summary.rows if summary and summary.history.sameSemantics(history) else None
    )
    table.replace(get_latest_from_history(history, latest_timestamps), built_from)
    return table


@releasing_stashes()
def build_models(
    lake: Lake, target: str = DEFAULT_TARGET, built_from: int | None = None
) -> None:
    """Build a target's staging view from the registered history, then both tables concurrently.

    The tables share one summary of the view. A table that fails to build keeps its previous data.
    """
    history = lake.spark.table(HISTORY_TABLE.name)
    view = build_staging_view(lake.spark, target)
    latest_ts = F.max("ingestion_ts").alias("ingestion_ts")
    summary = DailySummary(
        checkpoint_to_parquet(aggregate_daily_measures(view, latest_ts)), history
    )
    run_together(
        lake.spark,
        lambda: build_daily(lake, target, built_from, summary),
        lambda: build_latest(lake, target, built_from, summary),
    )


def run_models(lake: Lake, target: str = DEFAULT_TARGET) -> list[str]:
    """Fully rebuild a target's models from the lake's history and return their names."""
    build_models(lake, target, built_from=lake.history.declare().number)
    return get_model_names(target)


def register_lake(lake: Lake) -> None:
    """Register all of a lake's tables in the catalog, plus each built target's staging view."""
    lake.history.declare()
    for table in lake.tables():
        table.declare()
        target = table.spec.name.removesuffix(DAILY.name.format(target=""))
        if target != table.spec.name:
            build_staging_view(lake.spark, target)


def get_model_names(target: str) -> list[str]:
    """Return the catalog names of a target's view and tables."""
    return [
        resolve_catalog_name(name, target)
        for name in (STAGING_VIEW, DAILY.name, LATEST.name)
    ]


def describe_relation(spark: SparkSession, name: str) -> DataFrame:
    """Return one row with a model's materialization, row and coin counts, and latest date."""
    df = spark.table(name)
    time_column = "ingestion_date" if "ingestion_date" in df.columns else "ingestion_ts"
    is_view = spark.catalog.getTable(name).tableType == "VIEW"
    return df.agg(
        F.lit(name).alias("relation"),
        F.lit("view" if is_view else "table").alias("materialized"),
        F.count("*").alias("row_count"),
        F.count_distinct("coin_id").alias("coins"),
        F.max(time_column).cast("date").alias("newest_date"),
    )


def stg_coins_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the history as the source table and read it through the dev staging view."""
    register_source(spark, data_dir)
    return build_staging_view(spark)


def coins_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `dev_gold.coins_daily` and read it back."""
    register_source(spark, data_dir)
    build_staging_view(spark)
    return build_daily(create_temp_lake(spark)).read()


def coins_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `dev_gold.coins_latest` and read it back."""
    register_source(spark, data_dir)
    return build_latest(create_temp_lake(spark)).read()


def gold_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prod and dev, append the staged quotes, rebuild only dev, and describe all models."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    relations = run_models(lake, "prod") + run_models(lake, "dev")
    lake.history.append(read_staged_quotes(spark, data_dir))
    run_models(lake, "dev")
    descriptions = (describe_relation(spark, name) for name in relations)
    # Materialize now, because the catalog names may point to other data when the result is read.
    return checkpoint_to_parquet(reduce(DataFrame.unionByName, descriptions))
