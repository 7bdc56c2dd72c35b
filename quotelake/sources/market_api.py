"""Fetch paginated quotes from a market API on the executors and log each request."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.schemas import API_RESPONSE, to_ddl
from quotelake.session import register_module_by_value
from quotelake.sources.scratch import checkpoint_to_parquet

register_module_by_value(__name__)

# By default, a batch is three pages of 250 quotes in USD, with up to three attempts per page.
PAGES = (1, 2, 3)
PAGE_SIZE = 250
CURRENCY = "usd"
ATTEMPTS = 3
TIMEOUT_SECONDS = 30
PAUSE_SECONDS = 5

# HTTP status codes at or above this value are errors.
FIRST_ERROR_STATUS = 400

# Number of responses a task buffers before yielding an Arrow batch to Spark.
_REQUESTS_PER_BATCH = 200

# Takes an extract run row and a page number, and returns (status, body) or raises OSError.
Transport = Callable[[dict, int], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """Requests pages from the markets endpoint at `url`."""

    url: str
    timeout: float = TIMEOUT_SECONDS

    def __call__(self, run: dict, page: int) -> tuple[int, str]:
        query = urlencode(
            {"vs_currency": CURRENCY, "per_page": PAGE_SIZE, "page": page}
        )
        separator = "&" if "?" in self.url else "?"
        try:
            response = urlopen(self.url + separator + query, timeout=self.timeout)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", "replace")


def fetch_runs(
    runs: DataFrame,
    transport: Transport,
    pause: float = PAUSE_SECONDS,
    pages: Sequence[int] = PAGES,
    connections: int | None = None,
) -> DataFrame:
    """Fetch a batch for each run and return the request log.

    Runs are distributed across `connections` tasks, so callers can stay within a rate limit. The
    log is checkpointed eagerly, so rereading it never resends a request.
    """
    log_schema = StructType.fromDDL(to_ddl(API_RESPONSE))
    arrow_schema = to_arrow_schema(log_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_runs = (run for batch in batches for run in batch.to_pylist())
        log_rows = (
            row
            for run in partition_runs
            for row in fetch_run(run, transport, pause, pages)
        )
        while chunk := list(islice(log_rows, _REQUESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    num_partitions = connections or runs.sparkSession.sparkContext.defaultParallelism
    return checkpoint_to_parquet(
        runs.repartition(num_partitions, "extract_id").mapInArrow(
            fetch_partition, log_schema
        )
    )


def fetch_run(
    run: dict, transport: Transport, pause: float, pages: Sequence[int] = PAGES
) -> Iterator[dict]:
    """Fetch one run's pages, yielding a log row per request and stopping at the first failed page.

    Only HTTP error statuses are retried. A connection failure or a response without data ends
    the run.
    """
    for page in pages:
        for attempt in range(1, ATTEMPTS + 1):
            log_row = _request(run, transport, page, attempt)
            yield log_row
            if log_row["status_code"] is None:
                return
            if log_row["status_code"] < FIRST_ERROR_STATUS:
                break
        else:
            return
        time.sleep(pause)
        if not _has_data(log_row["body"]):
            return


def _request(run: dict, transport: Transport, page: int, attempt: int) -> dict:
    requested_at = datetime.now(UTC).replace(tzinfo=None)
    start_time = time.monotonic()
    try:
        status, body = transport(run, page)
    except (OSError, HTTPException):
        status, body = None, None
    return {
        "extract_id": run["extract_id"],
        "page_number": page,
        "attempt": attempt,
        "requested_at": requested_at,
        "status_code": status,
        "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
        "body": body,
    }


def _has_data(body: str | None) -> bool:
    try:
        payload = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(payload, list | dict) and len(payload) > 0
