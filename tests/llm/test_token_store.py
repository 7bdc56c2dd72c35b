import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from quotelake.llm.token_store import (
    read_token_store,
    token_store_round_trip,
    write_token_store,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    as_bytes,
    document_table,
    documents,
    write_input_tables,
    encode_text,
    edge_case_rows,
    random_text,
    tokenizer_path,
)

SHORT_ROWS = [(doc_id, random_text(doc_id, 30)) for doc_id in range(1500, 0, -1)]


@pytest.fixture
def store(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(documents(spark, SHORT_ROWS), str(tmp_path / "a store"))
    return tmp_path / "a store"


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, configure, name, end_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        documents(spark, edge_case_rows()), str(tmp_path), tokenizer_path(name), end_id
    )
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert_same_rows(
        [(row["doc_id"], row["token_ids"]) for row in stored_rows],
        [
            (doc_id, as_bytes(encode_text(text, end_id, name)))
            for doc_id, text in edge_case_rows()
        ],
    )
    non_null_ids = sorted(
        doc_id for doc_id, _ in edge_case_rows() if doc_id is not None
    )
    assert [row["doc_id"] for row in stored_rows] == [None, None, *non_null_ids]
    end_offsets = [row["start"] + row["n_tokens"] for row in stored_rows]
    assert [row["start"] for row in stored_rows] == [0, *end_offsets[:-1]]


def test_round_trip_returns_offsets_and_checksums(spark, tmp_path):
    table = document_table([(7, "Hello, world"), (3, None)])
    token_ids = encode_text("Hello, world", 2)
    result = token_store_round_trip(
        spark, write_input_tables(tmp_path, documents=table)
    )
    assert_same_rows(
        result.drop("stored_bytes"),
        [
            (3, 0, 1, zlib.crc32(as_bytes([2]))),
            (7, 1, len(token_ids), zlib.crc32(as_bytes(token_ids))),
        ],
    )


def test_doc_id_lookup_skips_unrelated_part_files(spark, store):
    part_files = sorted(store.glob("part-*"))
    assert len(part_files) > 2
    part_files[1].write_bytes(b"unreadable")
    actual = read_token_store(spark, str(store), doc_ids=[2, 1500, 9999])
    expected = [
        (doc_id, as_bytes(encode_text(random_text(doc_id, 30), 2)))
        for doc_id in (2, 1500)
    ]
    assert_same_rows(actual.select("doc_id", "token_ids"), expected)


def test_dictionary_improves_compression_of_short_documents(spark, store):
    arrays = (np.array(encode_text(text, 2), "<u2").tobytes() for _, text in SHORT_ROWS)
    [stored_bytes] = (
        read_token_store(spark, str(store)).groupBy().sum("stored_bytes").first()
    )
    assert stored_bytes < 0.9 * sum(len(zstandard.compress(array)) for array in arrays)


def test_rejects_overwrite_and_dictionary_mismatch(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(store))
    (store / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        read_token_store(spark, str(store)).count()


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).count() == 0
