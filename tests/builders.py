"""Test data builders. All coins, prices and API responses in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.sources.inputs import INPUT_TABLES

START = datetime(2026, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(day: float = 0, **offset: float) -> datetime:
    """Return `START` plus `day` days and any additional `timedelta` offset."""
    return START + timedelta(days=day, **offset)


def on(day: int) -> date:
    """Return the date of `at(day)`."""
    return at(day).date()


def day_partition(day: int) -> str:
    """Return the date partition value for `at(day)`."""
    return on(day).isoformat()


def quote(
    coin_id: str | None, time: datetime, price: float | None = 1.0, **others
) -> dict:
    """Build a quote history row."""
    return {
        "coin_id": coin_id,
        "symbol": coin_id,
        "name": coin_id,
        "current_price": price,
        "market_cap": 1000.0,
        "total_volume": 10.0,
        "page_number": 1,
        "ingestion_ts": time,
        "source": "markets_top",
    } | others


def change(change_id: int, op: str, row: dict, **others) -> dict:
    """Build a change feed row."""
    return {"change_id": change_id, "op": op, "changed_at": at(30), **row} | others


def coin(coin_id: object, price: object = 1.0, **others) -> dict:
    """Build a coin object in the source API format. Once loaded, it matches `quote`."""
    text_fields = {"id": coin_id, "symbol": coin_id, "name": coin_id}
    return (
        text_fields
        | {"current_price": price, "market_cap": 1000, "total_volume": 10}
        | others
    )


def page(*coins: object) -> str:
    """Serialize a page of coin objects to JSON."""
    return json.dumps(coins)


def envelope(file_key: str, time: datetime, data: str | None, **others) -> dict:
    """Build a raw page envelope."""
    return {
        "file_key": file_key,
        "page_number": 1,
        "ingestion_ts": time.isoformat(),
        "source": "markets_top",
        "data": data,
        "landed_at": time,
    } | others


def run(extract_id: int, time: datetime, **others) -> dict:
    """Build the run record for one attempt of the fetch step."""
    identifiers = {
        "extract_id": extract_id,
        "run_id": f"manual:{extract_id}",
        "source": "markets_top",
    }
    return identifiers | {"try_number": 1, "started_at": time} | others


def response(
    extract_id: int,
    page_number: int,
    attempt: int,
    status: int | None,
    body: str | None,
    **others,
) -> dict:
    """Build a request log row."""
    request_fields = {
        "extract_id": extract_id,
        "page_number": page_number,
        "attempt": attempt,
    }
    response_fields = {"status_code": status, "elapsed_ms": 100, "body": body}
    return request_fields | {"requested_at": at(0)} | response_fields | others


def arrow_table(columns: schemas.Columns, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, columns: schemas.Columns, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from rows with the given schema."""
    return spark.createDataFrame(arrow_table(columns, rows), schemas.to_ddl(columns))


def quotes(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of `quote` rows."""
    return make_dataframe(spark, schemas.QUOTE, rows)


def changes(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of `change` rows."""
    return make_dataframe(spark, schemas.COIN_CHANGE, rows)


def envelopes(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of `envelope` rows."""
    return make_dataframe(spark, INPUT_TABLES["bronze_pages"], rows)


def select_prices(df: DataFrame) -> DataFrame:
    """Select the coin ID, timestamp and price, the columns most tests assert on."""
    return df.select("coin_id", "ingestion_ts", "current_price")


def write_history(data_dir: Path, rows: Iterable[dict]) -> str:
    """Write `quote` rows as the input history table and return the data directory."""
    return write_inputs(data_dir, coins_markets=rows)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write rows as Parquet input tables and return the data directory."""
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(INPUT_TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
