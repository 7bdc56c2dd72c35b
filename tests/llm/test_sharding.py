import zlib
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from quotelake.llm.sharding import balanced_shards, shard_documents, write_shards
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    document_table,
    documents,
    write_input_tables,
    edge_case_rows,
)

ROWS = [(number, "é" * (number * 37 % 200)) for number in range(3000)]


def collect_shards(sharded_df):
    """Collect each shard's rows in slot order, asserting that the slots are contiguous."""
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_shard_boundaries_are_within_half_a_row_of_target(spark, tmp_path):
    result = balanced_shards(
        spark, write_input_tables(tmp_path, documents=document_table(ROWS))
    )
    assert get_physical_plan(result).count(") Exchange") == 1
    encoded = [(doc_id, text.encode()) for doc_id, text in ROWS]
    assert_same_rows(
        result.drop("shard", "slot"),
        [
            (doc_id, len(raw) + 16, zlib.crc32(raw), "bytes", None)
            for doc_id, raw in encoded
        ],
    )
    shards = collect_shards(result)
    end_offsets = list(
        accumulate(sum(row["size"] for row in shards[shard]) for shard in range(40))
    )
    assert all(
        abs(end - end_offsets[-1] * (shard + 1) / 40) <= 414 / 2
        for shard, end in enumerate(end_offsets)
    )


def test_splits_hot_key_and_preserves_sort_order(spark):
    def get_sort_key(doc_id):
        return None if doc_id < 100 else 5 if doc_id % 2 else (doc_id - 1000) ** 3

    order = F.expr(
        "if(doc_id < 100, null, if(doc_id % 2 = 1, 5, pow(doc_id - 1000, 3)))"
    )
    shards = collect_shards(shard_documents(documents(spark, ROWS), 10, order))
    keys = [get_sort_key(row["doc_id"]) for rows in shards.values() for row in rows]
    assert keys == [None] * 100 + sorted(keys[100:])
    sizes = [
        sum(len(row["text"].encode()) + 16 for row in rows) for rows in shards.values()
    ]
    assert len(sizes) == 10 and max(sizes) < 1.02 * min(sizes)


def test_sharding_is_independent_of_partition_count(spark, configure):
    expected = (
        shard_documents(documents(spark, ROWS, 1), 3)
        .select("doc_id", "shard", "slot")
        .collect()
    )
    configure("spark.sql.shuffle.partitions", "31")
    actual = shard_documents(documents(spark, ROWS, 5), 3).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(actual, expected)


def test_write_shards_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    write_shards(shard_documents(docs, 40), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = docs.drop("shard", "slot")
    assert_same_rows(stored_df.select(expected.columns), expected)
    assert collect_shards(stored_df).keys() <= set(range(40))


def test_handles_empty_input_and_single_shard(spark):
    assert shard_documents(documents(spark, []), 40).count() == 0
    assert list(collect_shards(shard_documents(documents(spark, ROWS[:1] * 5), 1))) == [
        0
    ]
