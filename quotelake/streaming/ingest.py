"""Ingest raw pages into the history table as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.groups import max_row_per_key
from quotelake.operators.joins import null_safe_join
from quotelake.plans.bronze.file_names import with_folder_date
from quotelake.plans.bronze.pages import (
    DELIVERY_ORDER,
    parse_pages,
    extract_valid_quotes,
)
from quotelake.plans.bronze.quarantine import QUARANTINE, get_rejected_pages
from quotelake.plans.silver.merge import merge_into_history
from quotelake.schemas import COIN, QUOTE, QUOTE_KEY
from quotelake.sources.inputs import read_envelopes, read_quotes
from quotelake.sources.scratch import cached
from quotelake.sources.tables import Table
from quotelake.sources.versions import TableSpec
from quotelake.streaming.runner import split_into_deliveries, start

# Lineage of each loaded quote, kept so that a late-arriving original cannot overwrite a correction.
QUOTE_ORIGINS = TableSpec(
    "live.quote_origins",
    {
        "coin_id": "string",
        "ingestion_ts": "timestamp_ntz",
        "extract_id": "bigint",
        "file_key": "string",
        "page_number": "int",
        "position": "int",
    },
    day_of="ingestion_ts",
    appendable=True,
)


def follow_raw_pages(
    lake: Lake, envelopes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert quotes from valid pages, and quarantine invalid pages and quotes with a null ID.

    Each page is validated independently because the rest of its file may not have arrived yet.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        is_valid = F.col("fault").isNull()
        has_id = F.col("coin_id").isNotNull()
        with cached(parse_pages(batch_df)) as pages:
            origins = _read_recorded_origins(
                lake.table(QUOTE_ORIGINS), pages.filter(is_valid)
            )
            quotes = extract_valid_quotes(pages.filter(is_valid))
            rejects = get_rejected_pages(pages.filter(~is_valid)).unionByName(
                _to_null_id_rejects(quotes.filter(~has_id))
            )
            _quarantine_new_rows(lake.table(QUARANTINE), rejects, load_id)
            _upsert_by_precedence(lake, quotes.filter(has_id), origins, load_id)

    return start(lake, "ingest", envelopes, process_batch, every)


def _to_null_id_rejects(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "file_key",
        "page_number",
        "position",
        F.lit("null_id").alias("reason"),
        F.lit("id").alias("field"),
        F.to_json(F.struct(*COIN)).alias("raw"),
    )


def _quarantine_new_rows(quarantine: Table, rejects: DataFrame, load_id: str) -> None:
    """Append rejects not already quarantined from a duplicate page or an earlier checkpoint."""
    join_keys = ["file_key", "page_number", "position", "reason"]
    with cached(rejects):
        if not rejects.isEmpty():
            existing = quarantine.read().select(join_keys)
            quarantine.append(
                null_safe_join(rejects, existing, join_keys, "anti"), load_id
            )


def _read_recorded_origins(origins: Table, pages: DataFrame) -> DataFrame:
    """Read the recorded origins for the pages' ingestion batches without flattening the pages."""
    batches = pages.select("ingestion_ts").distinct()
    return null_safe_join(
        origins.read(origins.days_of(pages)), batches, ["ingestion_ts"], "semi"
    )


def _upsert_by_precedence(
    lake: Lake, quotes: DataFrame, origins: DataFrame, load_id: str
) -> None:
    """Record the origins of quotes that take precedence over all earlier ones, then upsert them.

    After a crash between the two steps, a replayed quote ties with its own origin record, so ties
    are resolved in favor of the incoming quote.
    """
    incoming = quotes.withColumn("is_new", F.lit(True))
    candidates = incoming.unionByName(origins, allowMissingColumns=True)
    top_ranked = max_row_per_key(candidates, QUOTE_KEY, [*DELIVERY_ORDER, "is_new"])
    with cached(top_ranked.filter("is_new")) as upserts:
        lake.table(QUOTE_ORIGINS).append(upserts, load_id)
        merge_into_history(lake.history, upserts.select(*QUOTE), load_id)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the envelopes in batches, restart the stream for each, and return the history table."""
    lake = create_temp_lake(spark, read_quotes(spark, data_dir))
    for index, delivery in enumerate(
        split_into_deliveries(read_envelopes(spark, data_dir))
    ):
        lake.bronze.land(with_folder_date(delivery), f"delivery-{index}")
        follow_raw_pages(lake, lake.bronze.watch()).awaitTermination()
    return lake.history.read()
