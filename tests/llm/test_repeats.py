"""A duplicate row that makes up half of the corpus must be distributed across tasks."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.llm import packing
from quotelake.llm.exact_dedup import _split_into_blocks, find_exact_duplicates
from quotelake.llm.mixing import build_mixed_documents, plan_mix
from quotelake.llm.repeats import SALT_MIN_DUPLICATES, salt_duplicates
from quotelake.llm.sharding import row_size, shard_documents
from quotelake.llm.token_store import MANIFEST, read_token_store, write_token_store
from quotelake.sources.scratch import checkpoint_to_parquet
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    as_bytes,
    documents,
    encode_text,
    edge_case_rows,
    random_text,
)
from tests.llm.test_packing import collect_sequences
from tests.llm.test_sharding import collect_shards

COPIES = 1000
ROWS = [(number, random_text(number, 20)) for number in range(COPIES)]
ROWS += [(None, random_text(COPIES, 20))] * COPIES


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def max_null_id_share(df, partition_col):
    """Return the largest fraction of all null-ID rows held by a single partition."""
    counts = Counter(df.select(partition_col, "doc_id").collect())
    null_id_counts = [count for (_, doc_id), count in counts.items() if doc_id is None]
    return max(null_id_counts) / sum(null_id_counts)


def test_salting_makes_frequent_rows_unique_and_preserves_data(spark):
    frequent_rows = (
        [(None, None)] * 50
        + [(None, "")] * 5
        + [(20, "a", str(n % 7)) for n in range(30)]
    )
    rows = (
        edge_case_rows()
        + frequent_rows
        + [(21, "b")] * SALT_MIN_DUPLICATES
        + [(22, "c")] * (SALT_MIN_DUPLICATES - 1)
    )

    def collect_salted_rows(num_partitions):
        docs = documents(spark, rows, num_partitions).withColumn(
            "a.map", F.create_map("key", "value")
        )
        salted_df, salt_col = salt_duplicates(docs)
        assert salted_df.columns == [*docs.columns, salt_col]
        return salted_df.select("doc_id", "text", "source", salt_col).collect()

    actual = collect_salted_rows(1)
    assert_same_rows([row[:3] for row in actual], [(*row, None)[:3] for row in rows])
    salted_rows = [row for row in actual if row[3] is not None]
    assert (
        len(set(salted_rows))
        == len(salted_rows)
        == len(frequent_rows) + 1 + SALT_MIN_DUPLICATES
    )
    assert_same_rows(collect_salted_rows(5), actual)


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows(), [(None, str(number)) for number in range(50)]]
)
def test_salting_avoids_shuffle_without_frequent_rows(spark, rows):
    salted_df, salt_col = salt_duplicates(checkpoint_to_parquet(documents(spark, rows)))
    assert "Exchange" not in get_physical_plan(salted_df)
    assert salted_df.filter(F.isnull(salt_col)).count() == len(rows)


@pytest.mark.parametrize("order", [None, "doc_id"])
def test_shards_stay_balanced_with_duplicates(spark, order):
    sharded_df = shard_documents(documents(spark, ROWS), 10, order and F.col(order))
    shards = collect_shards(sharded_df.withColumn("size", row_size())).values()
    assert_same_rows(
        [(row["doc_id"], row["text"]) for rows in shards for row in rows], ROWS
    )
    sizes = [sum(row["size"] for row in rows) for rows in shards]
    assert len(sizes) == 10 and max(sizes) < 1.02 * min(sizes)


def test_exact_dedup_assigns_unique_row_keys_and_keeps_one_duplicate(spark):
    docs = documents(spark, ROWS)
    assert (
        _split_into_blocks(docs, 64)
        .groupBy("row", "position")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    duplicates_df = find_exact_duplicates(docs, 64).filter("doc_id IS NULL")
    counts_df = duplicates_df.groupBy("group_size", "kept").count()
    assert_same_rows(counts_df, [(COPIES, True, 1), (COPIES, False, COPIES - 1)])


def test_packing_distributes_duplicates_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "LEAST_TASK_BYTES", 1000)
    packed_df = checkpoint_to_parquet(
        packing.pack_documents(documents(spark, ROWS), 512)
    )
    expected = [(doc_id, as_bytes(encode_text(text, 1))) for doc_id, text in ROWS]
    assert_same_rows(packed_df.select("doc_id", "token_ids"), expected)
    assert collect_sequences(packed_df, 512)
    assert max_null_id_share(packed_df, F.shiftright("sequence_id", 32)) < 0.2


def test_token_store_distributes_duplicates_across_part_files(spark, tmp_path):
    write_token_store(documents(spark, ROWS), str(tmp_path))
    expected = [(doc_id, as_bytes(encode_text(text, 2))) for doc_id, text in ROWS]
    assert_same_rows(
        read_token_store(spark, str(tmp_path)).select("doc_id", "token_ids"), expected
    )
    manifest = json.loads((tmp_path / MANIFEST).read_text())
    assert (
        max(part["n_tokens"] for part in manifest["parts"])
        < 0.25 * manifest["n_tokens"]
    )


def test_mix_plan_and_build_distribute_duplicates_across_tasks(spark):
    docs = documents(spark, ROWS)
    mix = plan_mix(docs, {None: 1}, volume=2)
    planned_df = mix.documents.select("key.doc_id", "row_number")
    assert max_null_id_share(planned_df, F.shiftright("row_number", 33)) < 0.5
    mixed_df = build_mixed_documents(docs, mix)
    assert_same_rows(mixed_df.select("doc_id", "text"), ROWS * 2)
    assert max_null_id_share(mixed_df, F.spark_partition_id()) < 0.5
