import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.language_model import (
    DISCOUNT,
    class_model_scores,
    fit_class_model,
    score_documents,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    document_table,
    documents,
    write_input_tables,
    edge_case_rows,
    random_text,
    get_fold,
    words_of,
)

END_TOKEN = " "
PARTS_OF_SPEECH = [
    ["the", "a", "some"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "hears", "likes"],
]


def tokenize_words(text):
    return words_of(text, lower=True) + [END_TOKEN]


def random_sentences(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(pos_words) for _ in range(10) for pos_words in PARTS_OF_SPEECH
    )


def get_word_classes(model, words):
    class_ids = model.classes[model.units.of(pa.array(words, pa.string()))]
    return dict(zip(words, class_ids.tolist())) | {END_TOKEN: 0}


class ReferenceModel:
    """Pure Python reference for the class-based bigram model, using given word classes."""

    def __init__(self, texts, class_of, classes):
        tokens = [token for text in texts for token in tokenize_words(text)]
        class_ids = [class_of[token] for token in tokens]
        self.class_of = class_of
        self.classes = classes
        self.counts = Counter(tokens)
        self.sizes = Counter(class_ids)
        self.pairs = Counter(zip([0] + class_ids, class_ids))
        self.distinct = Counter(class_of[token] for token in self.counts)

    def probability(self, prev_class_id, class_id, count):
        class_prior = (self.sizes[class_id] + 1) / (self.sizes.total() + self.classes)
        smoothed_bigram_count = (
            self.pairs[prev_class_id, class_id] + self.classes * class_prior
        )
        transition_prob = smoothed_bigram_count / (
            self.sizes[prev_class_id] + self.classes
        )
        weight = count - DISCOUNT if count else DISCOUNT * self.distinct[class_id] + 1
        return (
            transition_prob * weight / (self.sizes[class_id] + 1)
            if class_id
            else transition_prob
        )

    def score(self, text):
        tokens = tokenize_words(text)
        class_ids = [self.class_of[token] for token in tokens]
        counts = (self.counts[token] for token in tokens)
        return sum(
            map(math.log10, map(self.probability, [0] + class_ids, class_ids, counts))
        )


def test_counts_and_base_scores_match_reference(spark, tmp_path):
    rows = edge_case_rows() + [(n, random_text(n, 50).title()) for n in range(100, 160)]
    counts = Counter(
        t for n, text in rows if get_fold(n, 5) != 1 for t in tokenize_words(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize_words(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        held_out = get_fold(doc_id, 5) == 1
        return (
            doc_id,
            held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    scores_df = class_model_scores(
        spark, write_input_tables(tmp_path, documents=document_table(rows))
    )
    assert_same_rows(
        scores_df.drop("score", "perplexity"),
        [build_expected_row(*row) for row in rows],
    )


@pytest.mark.parametrize("broadcast_words", [0, 40, 100_000])
def test_scores_match_reference_model_regardless_of_broadcast_size(
    spark, broadcast_words
):
    train_rows = [(n, random_text(n, 80)) for n in range(40)] + [
        (None, None),
        (9, random_text(9, 60)),
    ] * 2
    model = fit_class_model(documents(spark, train_rows), 6, 30, 16, 2, broadcast_words)
    words = list(
        {
            word
            for _, text in train_rows + edge_case_rows()
            for word in words_of(text, lower=True)
        }
    )
    reference = ReferenceModel(
        [text for _, text in train_rows], get_word_classes(model, words), 6
    )
    assert_same_rows(
        score_documents(documents(spark, edge_case_rows()), model).select(
            "doc_id", "score"
        ),
        [(doc_id, reference.score(text)) for doc_id, text in edge_case_rows()],
    )
    outcomes = [
        (reference.class_of[token], count) for token, count in reference.counts.items()
    ]
    outcomes += [(class_id, 0) for class_id in range(1, 6)]
    assert sum(
        reference.probability(3, *outcome) for outcome in outcomes
    ) == pytest.approx(1)


def test_exchange_clustering_learns_parts_of_speech_and_word_order(spark):
    model = fit_class_model(
        documents(spark, [(n, random_sentences(n)) for n in range(100)]), classes=4
    )
    pos_classes = [
        set(get_word_classes(model, pos_words).values()) - {0}
        for pos_words in PARTS_OF_SPEECH
    ]
    assert sorted(map(list, pos_classes)) == [[1], [2], [3]]
    reversed_text = " ".join(random_sentences(999).split()[::-1])
    scores_df = score_documents(
        documents(spark, [(1, random_sentences(999)), (2, reversed_text)]), model
    )
    perplexity = dict(scores_df.select("doc_id", "perplexity").collect())
    assert perplexity[1] < 4 and perplexity[2] > 100


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_tables
):
    held_out_df = class_model_scores(spark, str(sample_tables / "sf0.01")).filter(
        "held_out"
    )
    gains = np.subtract(*held_out_df.select("score", "base_score").toArrow().columns)
    assert (gains > 0).mean() > 0.95


def test_model_fit_on_empty_corpus_can_score_documents(spark):
    model = fit_class_model(documents(spark, []), classes=10)
    assert score_documents(documents(spark, []), model).count() == 0
    scores_df = score_documents(documents(spark, [(1, "a b")]), model)
    assert_same_rows(scores_df, [(1, 3, 0, 0.0, -3.0, 10.0)])
