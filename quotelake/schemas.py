"""Table schemas shared across jobs, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

COIN = {
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "current_price": "double",
    "market_cap": "double",
    "total_volume": "double",
}

# Timestamps are timezone-naive UTC, so results do not depend on the session time zone.
QUOTE = {
    **COIN,
    "page_number": "int",
    "ingestion_ts": "timestamp_ntz",
    "source": "string",
}

# Logical key of a quote. Uniqueness is not enforced: a coin can move to the next page mid-fetch.
QUOTE_KEY = ("coin_id", "ingestion_ts")

# Key of the tables with one row per coin per day.
COIN_DAY = ("coin_id", "ingestion_date")

# Deduplication order: keep the quote fetched last. The other columns are deterministic tiebreakers.
QUOTE_PRECEDENCE = (
    "page_number",
    "current_price",
    "market_cap",
    "total_volume",
    "symbol",
    "name",
    "source",
)

# One page of a batch. The payload is stored as a string to tolerate upstream schema drift.
ENVELOPE = {
    "file_key": "string",
    "page_number": "int",
    "ingestion_ts": "string",
    "source": "string",
    "data": "string",
}

EXTRACT_RUN = {
    "extract_id": "bigint",
    "run_id": "string",
    "try_number": "int",
    "started_at": "timestamp_ntz",
    "source": "string",
}

API_RESPONSE = {
    "extract_id": "bigint",
    "page_number": "int",
    "attempt": "int",
    "requested_at": "timestamp_ntz",
    "status_code": "int",
    "elapsed_ms": "int",
    "body": "string",
}

# Deduplication key of the request log: rows with the same key describe the same request.
REQUEST_KEY = ("extract_id", "page_number", "attempt")

COIN_CHANGE = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    **QUOTE,
}

QUOTE_LOOKUP = {"lookup_id": "bigint", "coin_id": "string", "as_of_ts": "timestamp_ntz"}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL string for `CREATE TABLE` and `DataFrameReader.schema`."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
