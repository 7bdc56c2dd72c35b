import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.batches import lengths_to_offsets
from quotelake.llm.corpus import LABEL_SCHEMA, read_labels
from quotelake.llm.crf import forward_backward
from quotelake.llm.toxicity import (
    drop_toxic,
    fit_from_labels,
    fit_from_spans,
    score_toxicity,
    toxicity_scores,
)
from tests.builders import arrow_table
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    write_input_tables,
    edge_case_rows,
    random_text,
    get_fold,
)

# Synthetic insults.
INSULTS = ["grobnik", "Grobnik!", "snarfle", "snarfled", "snarfles"]


def make_toxic_text(seed):
    words = random_text(seed, 80).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else random_text(n, 80))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (101, None),
        (100, 0),
        (1, 0),
    ]
    return fit_from_labels(
        documents(spark, rows + edge_case_rows()), make_labels(spark, labels * 2)
    )


@given(st.lists(st.lists(st.floats(-9, 9), max_size=7), max_size=4), st.floats(-6, 6))
@settings(deadline=None)
def test_marginals_match_brute_force_enumeration(sequences, coupling):
    marginals = []
    expected_pairs = 0.0
    log_partition = 0.0
    for scores in sequences:
        tags = np.array(list(itertools.product((0, 1), repeat=len(scores))))
        pair_counts = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ scores + coupling * pair_counts)
        marginals += list(weights @ tags / weights.sum())
        expected_pairs += weights @ pair_counts / weights.sum()
        log_partition += np.log(weights.sum())
    offsets = lengths_to_offsets([*map(len, sequences)])
    actual = forward_backward(np.array(sum(sequences, [])), offsets, coupling)
    assert actual.tagged == pytest.approx(marginals, rel=1e-9)
    assert actual[1:] == pytest.approx((expected_pairs, log_partition), rel=1e-9)


def test_toxic_spans_use_code_point_offsets(spark, tagger):
    text = "🙂 é\xa0ka lo\nGROBNIK, snarfled mi ne snarfle."
    scored_row = score_toxicity(documents(spark, [(1, text)]), tagger).first()
    assert [text[start:end] for start, end in scored_row["spans"]] == [
        "GROBNIK, snarfled",
        "snarfle.",
    ]
    assert scored_row["score"] > 0.9


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark, tagger):
    toxic_rows = [
        (50, random_text(1, 20_000) + " grobnik" * 40),
        (None, make_toxic_text(1)),
    ]
    docs = documents(spark, edge_case_rows() + toxic_rows)
    scores = [
        row["score"] for row in score_toxicity(docs, tagger).orderBy("score").collect()
    ]
    assert len(scores) == docs.count() and 0 <= scores[0] and scores[-1] <= 1
    filtered_df = drop_toxic(docs, tagger)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), edge_case_rows())


def test_fit_from_spans_learns_context_dependent_toxicity(spark):
    def make_example(seed):
        prefix = random_text(seed, 20) + " "
        suffix = " " + random_text(-seed, 20)
        if seed % 2:
            return prefix + "zog blat" + suffix, [(len(prefix), len(prefix) + 8)]
        return "zog " + prefix + "blat" + suffix, None

    schema = "text string, spans array<struct<start: int, end: int>>"
    tagger = fit_from_spans(
        spark.createDataFrame([*map(make_example, range(400))], schema)
    )
    docs = documents(spark, [(1, "ka zog blat lo"), (2, "zog ka lo blat")])
    scores_df = score_toxicity(docs, tagger)
    assert dict(scores_df.select("doc_id", "spans").collect()) == {1: [(3, 11)], 2: []}


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    scores_df = toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    held_out_df = scores_df.filter("held_out").join(
        read_labels(spark, data_dir), "doc_id"
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, tmp_path):
    docs = pq.read_table(sample_tables / "sf0.01" / "documents.parquet")
    labels = pq.read_table(sample_tables / "sf0.01" / "labels.parquet")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (get_fold(row["doc_id"], 3) == 1)}
        for row in labels.to_pylist()
    ]
    flipped_dir = write_input_tables(
        tmp_path, documents=docs, labels=arrow_table(LABEL_SCHEMA, flipped_labels)
    )
    scores = toxicity_scores(spark, str(sample_tables / "sf0.01")).collect()
    assert all(row["held_out"] == (get_fold(row["doc_id"], 3) == 1) for row in scores)
    assert_same_rows(toxicity_scores(spark, flipped_dir), scores)


@pytest.mark.parametrize(
    "rows, labels", [([], []), (edge_case_rows(), []), (edge_case_rows(), [(4, 1)])]
)
def test_keeps_all_rows_when_training_labels_lack_a_class(spark, rows, labels):
    docs = documents(spark, rows)
    assert drop_toxic(
        docs, fit_from_labels(docs, make_labels(spark, labels))
    ).count() == len(rows)
