"""Tests that the raw store is append-only and preserves payloads exactly."""

import json
from unittest.mock import Mock

import pytest

from quotelake.plans.bronze.file_names import with_folder_date
from quotelake.sources.files import Folder
from tests.builders import at, envelope, envelopes
from tests.comparison import assert_same_rows


def land(lake, landing_id, *rows):
    return lake.bronze.land(with_folder_date(envelopes(lake.spark, *rows)), landing_id)


def test_payloads_round_trip_unchanged(lake):
    payloads = [
        None,
        "",
        " [ 1,\n2 ] ",
        '{"cut',
        "\\\t\x00é\U0001f600",
        "x" * 20_000_001,
    ]
    paths = land(
        lake, "run", *(envelope(str(n), at(0), data) for n, data in enumerate(payloads))
    )
    stored = dict(lake.bronze.read(paths).select("file_key", "data").collect())
    assert [
        n for n, data in enumerate(payloads) if stored.get(str(n), "lost") != data
    ] == []


def test_landing_is_atomic_and_idempotent(lake, monkeypatch):
    first = envelope("a", at(0), "[1]")
    second = envelope("b", at(1), "[2]")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "create_text", Mock(side_effect=OSError("made-up crash")))
        land(lake, "scheduled:1+0", first, second)
    assert lake.bronze.read().isEmpty()

    paths = land(lake, "scheduled:1+0", first, second)
    assert len(paths) == 2 and land(lake, "scheduled:1+0", first, second) == paths
    land(lake, "other", envelope("c", at(0), "[3]"))
    assert_same_rows(lake.bronze.read().select("file_key"), [("a",), ("b",), ("c",)])


def test_small_load_writes_one_gzip_file_per_day_with_200_partitions(
    spark, lake, configure
):
    configure("spark.sql.shuffle.partitions", "200")
    df = envelopes(spark, *(envelope(str(i), at(i % 3), "[]") for i in range(600)))
    paths = lake.bronze.land(with_folder_date(df).repartition(200), "run")
    files = lake.bronze.read(paths).inputFiles()
    assert len(files) == 3 and all(file.endswith(".json.gz") for file in files)


def test_json_array_file_uses_its_path_as_file_key(lake, tmp_path):
    pages = [{"page_number": page_number, "data": "[]"} for page_number in (1, 2)]
    file_name = "batch_manual__2026-03-01T10:00:00+00:00.json"
    (tmp_path / file_name).write_text(json.dumps(pages))
    rows = lake.bronze.read([str(tmp_path)]).collect()
    assert sorted(row.page_number for row in rows) == [1, 2]
    assert all(row.file_key.endswith(f"/{file_name}") for row in rows)
