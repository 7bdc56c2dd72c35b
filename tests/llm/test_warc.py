import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from quotelake.llm.corpus import PAGE_SCHEMA
from quotelake.llm.warc import read_archives, warc_round_trip, write_archives
from quotelake.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    iter_records_in_range,
)
from tests.builders import arrow_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import CLASHING_NAMES, write_input_tables, random_text

FETCHED_AT = datetime(2026, 4, 1, tzinfo=UTC)

# Synthetic pages, each with its expected WARC record type and referenced page ID.
PAGES = [
    (1, "https://example.com/a", "é" * 500, "revisit", 3),
    (3, "https://example.com/b", "é" * 500, "response", None),
    (3, "https://example.com/b", "é" * 500, "response", None),
    (None, None, "é" * 500, "revisit", 3),
    (4, "https://example.com/c", "x" * 999, "response", None),
    (5, "https://example.com/c", "x" * 999, "response", None),
    (6, "https://example.com/\r\nWARC-Type: revisit", None, "response", None),
    (7, "", "", "response", None),
    (8, "https://example.com/ü", "\r\n\r\nWARC/1.1\r\n\r\n", "response", None),
    (9, "https://example.com/long", random_text(1, 200_000), "response", None),
]


def page_table(rows):
    return arrow_table(PAGE_SCHEMA, (dict(zip(PAGE_SCHEMA, row)) for row in rows))


def record(block, compression_level=6):
    return encode_record({"WARC-Type": "resource"}, block, compression_level)


def read_record_blocks(archive, split_bytes):
    file, size = io.BytesIO(archive), len(archive)
    return [
        warc_record.block
        for start in range(0, size, split_bytes)
        for warc_record in iter_records_in_range(file, size, start, start + split_bytes)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 7, 64, 10_000])
def test_each_record_belongs_to_exactly_one_split(split_bytes):
    blocks = [
        b"",
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        random_text(1, 50).encode(),
    ]
    assert (
        read_record_blocks(b"".join(record(block, 0) for block in blocks), split_bytes)
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [9_000, 50_000])
def test_archive_nested_in_payload_yields_no_extra_records(split_bytes):
    nested_archive = b"".join(
        record(random.Random(seed).randbytes(3000)) for seed in range(60)
    )
    blocks = [b"first", nested_archive, b"last", nested_archive]
    assert (
        read_record_blocks(b"".join(record(block, 0) for block in blocks), split_bytes)
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [5_000, 70_000, 1_000_000])
def test_detects_corruption_at_any_offset(split_bytes):
    archive = b"".join(
        record(random.Random(seed).randbytes(3000)) for seed in range(60)
    )
    # Deliberately corrupted copies: truncated, recompressed as one gzip member, or with four bytes replaced.
    corrupt_archives = [archive[:-5], gzip.compress(gzip.decompress(archive))]
    corrupt_archives += [
        archive[:offset] + b"oops" + archive[offset + 4 :]
        for offset in (0, 71_000, 150_000)
    ]
    for corrupt_archive in corrupt_archives:
        with pytest.raises(CorruptArchiveError):
            read_record_blocks(corrupt_archive, split_bytes)


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, pages=page_table(PAGES))
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha1(payload).hexdigest(),
            *rest,
        )
        for page_id, _, html, *rest in PAGES
    ]
    assert_same_rows(warc_round_trip(spark, data_dir).drop("url"), expected)


def test_archives_are_readable_in_small_splits_and_as_plain_gzip(spark, tmp_path):
    rows = [
        (page_id, f"https://example.com/{page_id}", random_text(page_id, 300))
        for page_id in range(200)
    ]
    pages_df = spark.createDataFrame(page_table(rows)).repartition(2)
    pages_df = pages_df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit(0)))
    archive_dir = tmp_path / "crawl 100%"
    assert write_archives(pages_df, str(archive_dir), FETCHED_AT) == 200
    actual = read_archives(spark, str(archive_dir), split_bytes=5000).select(
        "url", "payload"
    )
    assert_same_rows(actual, [(url, html.encode()) for _, url, html in rows])
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 200
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir), FETCHED_AT)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc_round_trip(
            spark, write_input_tables(tmp_path, pages=page_table([]))
        ).count()
        == 0
    )
