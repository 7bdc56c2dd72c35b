import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import batches
from quotelake.llm.corpus import sample_documents, row_key, select_rows_by_key
from quotelake.llm.tokens import Encoder, read_tokenizer
from quotelake.llm.words import count_words, split_words
from quotelake.sources.scratch import checkpoint_to_parquet
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    encode_text,
    edge_case_rows,
    random_text,
    tokenizer_path,
    words_of,
)

TEXTS = st.lists(
    st.none() | st.text("aB1'.sé\u0301Σ\x1c\x85\xa0 \t\n\x0b\x0c\r") | st.text()
)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string()))
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [words_of(text) for text in texts]
    assert count_words(pa.array(texts, pa.string())).tolist() == [*map(len, actual)]


@pytest.mark.parametrize(
    "name, goes_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_ids(name, goes_by_word):
    encoder = Encoder(read_tokenizer(tokenizer_path(name)))
    assert encoder.goes_by_word == goes_by_word

    @given(TEXTS)
    @settings(deadline=None)
    def check_encoding(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            token_ids[start:end].tolist() + [0]
            for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [encode_text(text, 0, name) for text in texts]

    check_encoding()


def test_split_batches_limits_slice_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["aaaa", None, "bbbbbbb", "c" * 50, "", "d"]})
    actual = [
        batch_slice["text"].to_pylist()
        for batch_slice in batches.split_batches([batch], "text")
    ]
    assert actual == [["aaaa", None, "bbbbbbb"], ["c" * 50], ["", "d"]]


def test_selects_one_row_per_key_with_one_shuffle_per_side(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = checkpoint_to_parquet(documents(spark, edge_case_rows()))
    expected = [(9, random_text(9, 60)), (10, random_text(10, 40)), (None, None)]
    result_df = select_rows_by_key(
        docs_df,
        checkpoint_to_parquet(
            documents(spark, expected).select(row_key().alias("key"))
        ),
    )
    assert (
        result_df.columns == docs_df.columns
        and get_physical_plan(result_df).count(") Exchange") == 2
    )
    assert_same_rows(result_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("sources", ["abc", "cab"])
def test_other_columns_break_ties_for_same_id_and_text(spark, sources):
    docs_df = documents(
        spark, [(1, "same", source) for source in sources], partitions=1
    )
    result_df = select_rows_by_key(docs_df, docs_df.select(row_key().alias("key")))
    assert_same_rows(result_df.select("source"), [("a",)])


def test_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    rows = [(doc_id, f"{doc_id:0100d}") for doc_id in range(200)] * 2
    assert sample_documents(documents(spark, rows), 30, 10_000).count() == 30
    samples = [
        sample_documents(documents(spark, rows, num_partitions), 30, 1050)
        for num_partitions in (1, 5)
    ]
    assert samples[0].count() == 10
    assert_same_rows(*samples)
