import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import quality
from quotelake.llm.corpus import read_labels
from quotelake.llm.quality import (
    JUNK_POLICY,
    QUALITY_METRICS,
    RULES,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
    measure,
    quality_verdicts,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    document_table,
    documents,
    write_input_tables,
    edge_case_rows,
    random_text,
    words_of,
)

FRAGMENTS = st.sampled_from(["a ", "a ", "b ", "AB", "é|", "\n", "\r", "7"])


def compute_reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        len(lines),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(word.isupper() and len(word) > 1 for word in words),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
    )


@given(st.lists(st.lists(FRAGMENTS).map("".join)))
@settings(deadline=None, max_examples=300)
def test_metrics_match_reference(texts):
    metrics = pa.table(measure(pa.array(texts, pa.string()))).select(QUALITY_METRICS)
    assert collect_rows(metrics) == [compute_reference_metrics(text) for text in texts]


def test_ngram_hash_collisions_are_not_counted_as_repeats(monkeypatch):
    monkeypatch.setattr(
        quality, "hash_windows", lambda hashes, width: hashes[width - 1 :] % 2
    )
    texts = [random_text(1, 50), "a b c d e x a b c d e"]
    assert measure(pa.array(texts))["n_repeat_words"].tolist() == [0, 10]


def test_computes_metrics_for_every_edge_case_row(spark):
    metrics_df = compute_quality_metrics(documents(spark, edge_case_rows())).select(
        "doc_id", *QUALITY_METRICS
    )
    assert_same_rows(
        metrics_df,
        [
            (doc_id, *compute_reference_metrics(text))
            for doc_id, text in edge_case_rows()
        ],
    )


def test_verdicts_at_threshold_boundaries(spark, tmp_path):
    def make_unique_words(count):
        return " ".join(f"word{i}" for i in range(count))

    phrase = "one two three four five"
    rows = [
        (1, make_unique_words(9)),
        (2, make_unique_words(10)),
        (3, f"{phrase} {make_unique_words(40)} {phrase}"),
        (4, f"{phrase} {make_unique_words(39)} {phrase}"),
        (5, make_unique_words(20) + "||"),
        (6, make_unique_words(20) + "|||"),
        (7, None),
    ]
    verdicts_df = quality_verdicts(
        spark, write_input_tables(tmp_path, documents=document_table(rows))
    )
    assert_same_rows(
        verdicts_df.select("doc_id", "base_failed", "kept", "failed_rules"),
        [
            (1, True, False, "too_short,brief"),
            (2, False, True, "brief"),
            (3, False, True, "some_repeated_phrases"),
            (4, True, False, "repeated_phrases,brief,some_repeated_phrases"),
            (5, False, True, "brief"),
            (6, False, False, "many_symbols,brief"),
            (7, True, False, "too_short,brief"),
        ],
    )


def test_ablation_matches_applying_policy_without_rule(spark, sample_tables):
    docs_df = spark.read.parquet(str(sample_tables / "sf0.01" / "documents.parquet"))
    assert "Exchange" not in get_physical_plan(compute_quality_metrics(docs_df))
    metrics_df = spark.createDataFrame(compute_quality_metrics(docs_df).toArrow())
    kept_count = apply_policy(metrics_df, STRICT_POLICY).filter("kept").count()
    regained_by_rule = dict(
        compute_rule_ablations(metrics_df, STRICT_POLICY)
        .select("rule", "regained_docs")
        .collect()
    )
    assert (
        regained_by_rule.keys() == {rule.name for rule in RULES}
        and regained_by_rule["many_symbols"] > 0
    )
    for name in ("many_symbols", "repeated_phrases", "brief"):
        fatal = {*STRICT_POLICY.fatal} - {name}
        minor = {*STRICT_POLICY.minor} - {name}
        ablated_policy = replace(STRICT_POLICY, fatal=tuple(fatal), minor=tuple(minor))
        assert (
            apply_policy(metrics_df, ablated_policy).filter("kept").count()
            == kept_count + regained_by_rule[name]
        )
    comparison_df = compare_policies(metrics_df, JUNK_POLICY, STRICT_POLICY).filter(
        "kept_after"
    )
    assert collect_rows(comparison_df.select("kept_before", "docs")) == [
        (True, kept_count)
    ]


def test_junk_policy_agrees_with_labels(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    labeled_df = quality_verdicts(spark, data_dir).join(
        read_labels(spark, data_dir), "doc_id"
    )
    confusion = Counter(
        collect_rows(labeled_df.filter("not base_failed").select("quality", "kept"))
    )
    assert confusion[1, False] < 0.01 * confusion[1, True]
    assert confusion[0, True] < 0.1 * confusion[0, False]


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_quality_metrics(documents(spark, []))
    assert (
        apply_policy(metrics_df, JUNK_POLICY).count()
        == compute_rule_ablations(metrics_df, JUNK_POLICY).count()
        == 0
    )
