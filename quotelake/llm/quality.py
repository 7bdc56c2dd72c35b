"""Document quality rules, with failures stored as a bitmask in a metrics table.

Scanning the text is the expensive step, so it happens once: the metrics table stores each
document's metrics and one bit per failed rule. Policies are masks over those bits, so applying a
new policy or running a rule ablation only needs the metrics table.
"""

import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import Arrays, map_texts, segment_sums
from quotelake.llm.corpus import select_id_and_text, read_documents
from quotelake.llm.words import TokenizedTexts, hash_windows, mix64, split_words
from quotelake.sources.scratch import checkpoint_to_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

QUALITY_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that belong to markup rather than prose",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of five that occur twice or more",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words of two or more characters in upper case",
    "n_stutter_words": "words that equal the word before",
}


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics. Never reuse a rule's bit: stored bitmasks depend on it."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 10"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(4, "short_words", "word_chars < 2 * n_words"),
    QualityRule(5, "long_words", "word_chars > 15 * n_words"),
    QualityRule(6, "few_letters", "100 * n_letter_words < 70 * n_words"),
    QualityRule(7, "shouting", "100 * n_upper_words > 50 * n_words"),
    QualityRule(8, "stuttering", "100 * n_stutter_words > 30 * n_words"),
    QualityRule(9, "brief", "n_words < 50"),
    QualityRule(10, "some_repeated_phrases", "100 * n_repeat_words > 10 * n_words"),
    QualityRule(11, "some_repeated_lines", "100 * n_dup_lines > 20 * n_lines"),
    QualityRule(12, "short_lines", "n_words < 5 * n_lines"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no `fatal` rules and at most `tolerated` of the `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        """Return whether a failure bitmask passes this policy."""
        minor_failures = F.bit_count(bits.bitwiseAND(build_rule_mask(self.minor)))
        return (bits.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
JUNK_POLICY = QualityPolicy(
    2,
    BASE_POLICY.fatal
    + ("repeated_lines", "many_symbols", "short_words", "long_words")
    + ("few_letters", "shouting", "stuttering"),
)
STRICT_POLICY = QualityPolicy(
    3,
    JUNK_POLICY.fatal,
    minor=("brief", "some_repeated_phrases", "some_repeated_lines", "short_lines"),
    tolerated=1,
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and pass/fail result under `JUNK_POLICY`."""
    metrics = checkpoint_to_parquet(
        compute_quality_metrics(read_documents(spark, data_dir))
    )
    base_failed = ~BASE_POLICY.keeps(F.col("failure_bits"))
    result = apply_policy(metrics, JUNK_POLICY).withColumn("base_failed", base_failed)
    first_cols = ["doc_id", *list(QUALITY_METRICS)[:5], "base_failed", "kept"]
    return result.select(
        *first_cols, *(name for name in result.columns if name not in first_cols)
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the metrics and `failure_bits` for every input row, including duplicates.

    Requires no shuffle. Null or empty text scores 0 on every metric and so fails `too_short`. A
    value exactly at a rule's threshold passes. Null ids are preserved; other columns are ignored.
    """
    metrics = map_texts(
        select_id_and_text(docs), measure, dict.fromkeys(QUALITY_METRICS, "bigint")
    )
    bits = (F.shiftleft(F.expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES)
    return metrics.withColumn("failure_bits", reduce(operator.add, bits))


def apply_policy(metrics: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Add `kept`, `policy_version` and comma-separated `failed_rules` to a metrics table."""
    bits = F.col("failure_bits")
    failed_rules = (F.when(_fails_rule(bits, rule), rule.name) for rule in RULES)
    return metrics.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(metrics: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Count each rule's failures, and the documents and words recovered if the policy dropped it.

    The metrics are pre-aggregated by failure bitmask, so a single scan covers all rules.
    """
    bits = F.col("failure_bits")
    rule_effects = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            _fails_rule(bits, rule).alias("fails"),
            (
                policy.keeps(bits.bitwiseAND(~(1 << rule.bit))) > policy.keeps(bits)
            ).alias("decides"),
        )
        for rule in RULES
    )
    return (
        _aggregate_by_failure_bits(metrics)
        .select("docs", "words", F.inline(F.array(*rule_effects)))
        .groupBy("rule")
        .agg(
            _sum_if("fails", "docs").alias("failed_docs"),
            _sum_if("decides", "docs").alias("regained_docs"),
            _sum_if("decides", "words").alias("regained_words"),
        )
    )


def compare_policies(
    metrics: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words for each combination of pass/fail results under two policies."""
    bits = F.col("failure_bits")
    kept_flags = old.keeps(bits).alias("kept_before"), new.keeps(bits).alias(
        "kept_after"
    )
    totals = F.sum("docs").alias("docs"), F.sum("words").alias("words")
    return _aggregate_by_failure_bits(metrics).groupBy(*kept_flags).agg(*totals)


def build_rule_mask(rule_names: Collection[str]) -> int:
    """Return the bitmask for the named rules. Raises `KeyError` for an unknown name."""
    bit_by_name = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bit_by_name[name] for name in set(rule_names))


def measure(texts: pa.Array) -> Arrays:
    """Compute all `QUALITY_METRICS` for a batch of texts."""
    words = split_words(texts)
    text_idx = words.owners()
    word_lengths = pc.utf8_length(words.vocabulary)
    is_upper = pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(word_lengths, 1))
    word_keys = text_idx << 32 | words.codes
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts(),
        "word_chars": words.totals(word_lengths),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words, word_keys),
        "n_lines": n_lines,
        "n_letter_words": words.totals(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.totals(is_upper),
        "n_stutter_words": segment_sums(
            np.diff(word_keys, prepend=-1) == 0, words.bounds
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_idx = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    distinct = np.unique(text_idx << 32 | codes) >> 32
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts, word_keys: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    Hashing narrows the search to a few candidates, which are then compared word by word.
    `word_keys` includes the text index, so an n-gram that spans two texts is always unique.
    """
    hashes = hash_windows(mix64(word_keys), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    candidates = np.flatnonzero(
        pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    )
    positions = candidates[:, None] + np.arange(REPEAT_WINDOW)
    positions = positions[np.lexsort(word_keys[positions].T)]
    equals_next = (word_keys[positions[1:]] == word_keys[positions[:-1]]).all(axis=1)
    is_repeated = np.zeros(len(word_keys), bool)
    is_repeated[positions[1:][equals_next]] = is_repeated[
        positions[:-1][equals_next]
    ] = True
    return segment_sums(is_repeated, words.bounds)


def _aggregate_by_failure_bits(metrics: DataFrame) -> DataFrame:
    totals = F.count("*").alias("docs"), F.sum("n_words").alias("words")
    return metrics.groupBy("failure_bits").agg(*totals)


def _fails_rule(bits: Column, rule: QualityRule) -> Column:
    return bits.bitwiseAND(1 << rule.bit) != 0


def _sum_if(condition: str, value: str) -> Column:
    return F.sum(F.when(F.col(condition), F.col(value)).otherwise(0))
