import itertools

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import document_table, documents, edge_case_rows, random_text

# All strings over {a, b} up to length five, twice. Each is a prefix or permutation of others.
TEXTS = [
    "".join(letters)
    for size in range(6)
    for letters in itertools.product("ab", repeat=size)
]
SIMILAR_ROWS = list(enumerate(TEXTS * 2))


def assert_groups_equal_texts(result_df, table):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(result_df.select(expected.schema.names), collect_rows(expected))


def test_sample_documents_match_reference_sql(spark, sample_tables):
    table = pq.read_table(sample_tables / "sf0.01" / "documents.parquet")
    assert_groups_equal_texts(
        exact_duplicates(spark, str(sample_tables / "sf0.01")), table
    )


def test_handles_edge_cases_and_skewed_group(spark):
    long_text = random_text(7, 30_000)
    rows = edge_case_rows() + [
        (20, long_text),
        (21, long_text + " "),
        (22, long_text[:90_000] + "!" + long_text[90_001:]),
    ]
    rows += [(doc_id, random_text(1, 3000)) for doc_id in range(100, 400)]
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=8192)
    assert_groups_equal_texts(result_df, document_table(rows))


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_distinguishes_similar_texts_despite_hash_collisions(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: F.hash(*columns).cast("long") % 2
        )
    result_df = find_exact_duplicates(documents(spark, SIMILAR_ROWS), block_bytes=1)
    assert_groups_equal_texts(result_df, document_table(SIMILAR_ROWS))


def test_duplicate_groups_are_independent_of_partitioning(spark, configure):
    baseline_df = find_exact_duplicates(
        documents(spark, SIMILAR_ROWS, 1), block_bytes=3
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        baseline_df,
        find_exact_duplicates(documents(spark, SIMILAR_ROWS, 5), block_bytes=3),
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(2, "a"), (2, "b"), (None, "c"), (4, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
