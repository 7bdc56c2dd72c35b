import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotelake.llm import tiles
from quotelake.llm.minhash import HASHES_PER_BATCH, MinHasher
from quotelake.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import documents, edge_case_rows, random_text, words_of


def get_shingles(text):
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(rows, threshold_pct):
    shingle_sets, labels = [get_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in itertools.combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_id_by_label = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_id_by_label[label] = min(doc_id, min_id_by_label.get(label, doc_id))
    return [
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}-{i}"
    return " ".join(words)


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def assert_matches_brute_force(spark, rows, **options):
    result_df = find_near_duplicates(documents(spark, rows), 0.85, **options)
    expected = brute_force_components(rows, 85)
    assert_same_rows(result_df.select("doc_id", "n_shingles", "component_id"), expected)
    return {doc_id: component_id for doc_id, _, component_id in expected}


@pytest.fixture
def verified(monkeypatch):
    """Record the number of shingle sets passed to each `tiles._verify` call."""
    counts, original_verify = [], tiles._verify

    def count_and_verify(df, *args):
        counts.append(df.count())
        return original_verify(df, *args)

    monkeypatch.setattr(tiles, "_verify", count_and_verify)
    return counts


def test_sample_documents_match_brute_force(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    table = pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_components(collect_rows(table), 85)
    ]
    assert_same_rows(near_duplicates(spark, str(data_dir)), expected)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    rows = edge_case_rows() + [
        (20, "ONE"),
        (21, "É"),
        (22, "é"),
        (23, apply_random_edits(random_text(7, 30_000), 1, 50)),
    ]
    rows += [(30, numbered_words(0, 104)), (31, numbered_words(0, 89))]
    rows += [(32, numbered_words(200, 304)), (33, numbered_words(200, 288))]
    rows += [
        (140 - step, numbered_words(1000 + 7 * step, 1104 + 7 * step))
        for step in range(41)
    ]
    components = assert_matches_brute_force(spark, rows)
    assert [components[n] for n in (2, 20, 22, 23, 31, 33, 140)] == [
        2,
        4,
        22,
        7,
        30,
        33,
        100,
    ]


def test_group_spanning_multiple_tiles_matches_brute_force(spark):
    original = random_text(1, 200)
    rows = [(n, apply_random_edits(original, n, 1 + n % 5)) for n in range(150)]
    # Each of these matches only one copy, which is itself dissimilar to all other documents.
    rows += [
        (1000 + n, apply_random_edits(text, 1000 + n, 2))
        for n, text in rows
        if n % 5 == 4
    ]
    components = assert_matches_brute_force(spark, rows, block_sets=8)
    assert 20 < len(set(components.values())) < 100


@pytest.mark.parametrize("seed", range(3))
def test_copies_with_random_deletions_and_insertions_match_brute_force(spark, seed):
    rng = random.Random(seed)
    texts = [random_text(seed, 120)]
    for i in range(160):
        words = rng.choice(texts[:1] * 200 + texts).split()
        start = rng.randrange(0, 120, 10)
        words[start : start + rng.randrange(25)] = random_text(
            99 + i, rng.randrange(20)
        ).split()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), block_sets=4)


@pytest.mark.parametrize("with_bare_template, groups", [(False, 400), (True, 1)])
def test_templated_pages_avoid_all_pairs_comparison(
    spark, verified, with_bare_template, groups
):
    rows = [
        (n, numbered_words(0, 104) + " " + numbered_words(1000 * n, 1000 * n + 12))
        for n in range(1, 401)
    ]
    rows += [(0, numbered_words(0, 104))] * with_bare_template
    assert (
        len(set(assert_matches_brute_force(spark, rows, block_sets=8).values()))
        == groups
    )
    all_pairs_cost = len(rows) * len(rows) / 8
    assert sum(verified) < all_pairs_cost / 2
    assert with_bare_template or sum(verified) < 12 * len(rows)


@pytest.mark.parametrize("shared, survive", [(850, 300), (500, 0)])
def test_sequential_pruning_keeps_similar_sets_and_drops_dissimilar_sets(
    shared, survive
):
    hasher = MinHasher(0.85, 1e-5)
    rng = np.random.default_rng(1)
    num_retained = 0
    for _ in range(300):
        union = rng.integers(0, 2**64, 1000, np.uint64)
        signatures = np.stack(
            [hasher.signature(union), hasher.signature(union[:shared])]
        )
        num_retained += len(hasher.survivors(signatures, 0, np.array([1])))
    assert num_retained == survive


def test_prunes_when_posterior_falls_below_per_batch_error_budget():
    hasher = MinHasher(0.8, 1e-3)
    grid = np.linspace(0, 1, 200_001)
    for batch, min_matches in enumerate(hasher.least_matches, start=1):
        densities = [
            grid**m * (1 - grid) ** (batch * HASHES_PER_BATCH - m)
            for m in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert (
            pruned_posterior
            < 1e-3 / 2 / len(hasher.least_matches)
            <= retained_posterior
        )


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = random_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (6, apply_random_edits(text, 1, 2)),
        (7, None),
        (8, " "),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(5, text), (7, None), (8, " ")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
