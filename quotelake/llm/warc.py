"""Write web pages to compressed WARC archives and read them in parallel.

Gzip files are not splittable in Spark, so each archive would normally be read by a single task.
However, an archive is a sequence of gzip members, one per record. Each task here takes a byte
range, finds the first member in it, and reads the records that start within the range.
"""

import base64
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    SLICE_BYTES,
    Arrays,
    Batches,
    map_batches,
    split_batches,
)
from quotelake.llm.corpus import read_pages, get_shuffle_partitions
from quotelake.llm.storage import (
    create_file,
    create_output_dir,
    open_file,
    part_file_name,
)
from quotelake.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    iter_records_in_range,
)
from quotelake.operators.joins import null_safe_join
from quotelake.sources.scratch import (
    releasing_stashes,
    create_scratch_folder,
    checkpoint_to_parquet,
)

# Below this payload size, a revisit record would save no space.
REVISIT_MIN_BYTES = 1000

# Standard WARC profile URI for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = {
    "file": "string",
    "offset": "bigint",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "url": "string",
    "headers": "map<string, string>",
    "payload": "binary",
}


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the page index."""
    archive_dir = create_scratch_folder(spark, "warc")
    write_archives(read_pages(spark, data_dir), archive_dir, datetime.now(UTC))
    return build_page_index(read_archives(spark, archive_dir))


def write_archives(
    pages: DataFrame,
    location: str,
    fetched_at: datetime,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    compression_level: int = 4,
) -> int:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the record count.

    Each task writes one archive into a new directory. The payload is the UTF-8 encoded HTML, or
    empty for null. Identical payloads of at least `revisit_min_bytes` are deduplicated: the page
    with the largest id becomes a response, and the others become revisits that refer to it. Null
    ids rank lowest, ties are broken by record id, and exact duplicate rows produce duplicate
    records. A null id or URL omits that header. Empty input writes no files, and other columns are
    ignored.
    """
    output_dir = create_output_dir(pages.sparkSession, location)
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Iterator[Arrays]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        with create_file(f"{output_dir}/{part_file_name('warc.gz')}") as file:
            for count, row in enumerate(chain([first_row], rows), start=1):
                file.write(_encode_page(row, date, compression_level))
        yield {"records": [count]}

    with releasing_stashes():
        records = _with_original_record_ids(pages, revisit_min_bytes)
        [num_written] = (
            map_batches(records, write_partition, {"records": "bigint"})
            .agg(F.sum("records"))
            .first()
        )
    return num_written or 0


def read_archives(
    spark: SparkSession, location: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Recursively read the `.warc.gz` files under `location`, returning one row per record.

    Files are divided into splits of `split_bytes`, which are distributed evenly across tasks. The
    job fails if an archive is corrupt, truncated, or compressed as a whole rather than per record.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    files = reader.load(location).filter("length > 0")
    splits = files.select("path", "length", F.explode(starts).alias("start"))

    def read_splits(batches: Batches) -> Iterator[Arrays]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            path, file_size, start = split.values()
            yield from _read_range(path, file_size, start, start + split_bytes)

    return map_batches(
        splits.repartition(get_shuffle_partitions(spark)), read_splits, RECORD_SCHEMA
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the size and SHA-1 of each page's full payload, resolving revisits to their responses.

    Other record types are dropped. A revisit whose response is missing gets nulls.
    """
    pages = checkpoint_to_parquet(
        records.select(
            F.col("headers")["warc-page-id"].try_cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to",
            "url",
        )
    )
    payload_cols = "payload_bytes", "payload_digest"
    responses = pages.filter(F.col("record_type") == "response")
    revisits = pages.filter(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "url", F.col("refers_to").alias("record_id")
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_cols
    )
    resolved = null_safe_join(revisits, originals.distinct(), ["record_id"], "left")
    page_index = responses.withColumn(
        "refers_to", F.lit(None).cast("long")
    ).unionByName(resolved)
    return page_index.drop("record_id")


def _with_original_record_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an `original` column with the record id a revisit refers to, or null for a response."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = (
        pages.select(F.col("page_id").cast("long"), "url", payload)
        .withColumn("digest", F.sha1("payload"))
        .withColumn("record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    original_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias("original")
    large_pages = pages.filter(F.octet_length("payload") >= min_bytes)
    digest_counts = large_pages.groupBy("digest").agg(
        original_id, F.count("*").alias("copies")
    )
    originals = checkpoint_to_parquet(digest_counts.filter("copies > 1").drop("copies"))
    joined = null_safe_join(pages, originals, ["digest"], "left")
    return joined.withColumn("original", F.nullif("original", "record_id"))


def _encode_page(page: dict, date: str, compression_level: int) -> bytes:
    original_id = page["original"]
    payload = page["payload"]
    url = page["url"]
    headers = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": _md5_to_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Refers-To": original_id and _md5_to_urn(original_id),
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    return encode_record(
        headers,
        http_headers if original_id else http_headers + payload,
        compression_level,
    )


def _md5_to_urn(md5: str) -> str:
    return f"<{UUID(md5, version=3).urn}>"


def _read_range(path: str, file_size: int, start: int, end: int) -> Iterator[Arrays]:
    records, buffered_bytes = [], 0
    with open_file(path) as file:
        try:
            for record in iter_records_in_range(file, file_size, start, end):
                records.append(record)
                buffered_bytes += len(record.block)
                if buffered_bytes >= SLICE_BYTES:
                    yield _records_to_columns(path, records)
                    records, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error
    if records:
        yield _records_to_columns(path, records)


def _records_to_columns(path: str, records: list[WarcRecord]) -> Arrays:
    def get_header_values(name: str) -> list[str | None]:
        return [record.headers.get(name) for record in records]

    return {
        "file": [path] * len(records),
        "offset": [record.offset for record in records],
        "record_type": get_header_values("warc-type"),
        "record_id": get_header_values("warc-record-id"),
        "refers_to": get_header_values("warc-refers-to"),
        "url": get_header_values("warc-target-uri"),
        "headers": [record.headers for record in records],
        "payload": [record.payload() for record in records],
    }
