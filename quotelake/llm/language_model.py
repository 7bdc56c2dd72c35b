"""Score texts with a class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). The most frequent words are
clustered individually. All others, including out-of-vocabulary words, are hashed into suffix
buckets, which are clustered alongside the frequent words. A task can therefore look up any word's
class in a small table, while every word in the corpus keeps its exact count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    Arrays,
    Batches,
    map_batches,
    segment_sums,
    split_batches,
)
from quotelake.llm.corpus import (
    select_id_and_text,
    is_held_out,
    read_documents,
    text_or_empty,
)
from quotelake.llm.word_classes import (
    BOUNDARY_ID,
    BIGRAM_SCHEMA,
    cluster_units,
    count_unit_bigrams,
)
from quotelake.llm.words import TokenizedTexts, hash_strings, split_words
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet

NUM_FOLDS = 5

# Absolute discount on each seen word's count, reserving mass for unseen words in its class.
DISCOUNT = 0.75

_PARTIAL_SCORE_SCHEMA = {
    "row_number": "bigint",
    "doc_id": "bigint",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
    "rare": "array<struct<word: string, repeats: int, class: int>>",
}


class UnitVocabulary(NamedTuple):
    """Assigns clustering unit ids: the boundary, then suffix buckets (`pools`), then `words`."""

    words: pa.Array
    pools: int

    def count(self) -> int:
        return 1 + self.pools + len(self.words)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return 1 + np.where(
            ranks < 0, _assign_suffix_buckets(words, self.pools), self.pools + ranks
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. Only `word_counts` grows with the corpus, and it stays distributed."""

    word_counts: DataFrame
    frequent: pa.Table
    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray

    def tokens(self) -> int:
        """Return the number of training tokens, including one end-of-text token per text."""
        return int(self.transitions.sum())

    def texts(self) -> int:
        """Return the number of training texts."""
        return int(self.transitions[BOUNDARY_ID].sum())

    def log_steps(self) -> np.ndarray:
        """Return log10(transition probability / target class weight) for each pair of classes.

        Multiplying the ratio by a word's weight gives the word's probability. Transitions are
        smoothed towards the marginal class distribution.
        """
        class_counts = self.transitions.sum(axis=1)
        prior_strength = len(self.transitions)
        class_probs = (class_counts + 1) / (class_counts + 1).sum()
        smoothed = (self.transitions + prior_strength * class_probs) / (
            class_counts + prior_strength
        )[:, None]
        return np.log10(smoothed / np.append(1, class_counts[1:] + 1))

    def unseen_weights(self) -> np.ndarray:
        """Return the weight each class reserves for an out-of-vocabulary word."""
        return DISCOUNT * self.class_words + 1


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the four training folds and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_class_model(docs.filter(~is_held_out(NUM_FOLDS)))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out(NUM_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens()).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def fit_class_model(
    docs: DataFrame,
    classes: int = 48,
    clustered_words: int = 3072,
    num_buckets: int = 3072,
    sweeps: int = 8,
    broadcast_words: int = 1 << 18,
) -> ClassModel:
    """Count words and bigrams in the ASCII-lowercased texts and cluster the words into classes.

    Counts for at most `broadcast_words` words are broadcast for scoring. The limit does not affect
    scores, because the remaining counts are joined. Duplicate rows are counted each time, and
    frequency ties are broken alphabetically. Empty input gives a uniform class distribution.
    """
    texts = docs.select(text_or_empty())
    word_counts = checkpoint_to_parquet(_count_words(texts, num_buckets))
    frequent_words = _collect_frequent_words(word_counts, broadcast_words)
    top_words = (
        word_counts.orderBy(F.desc("count"), "word").limit(clustered_words).toArrow()
    )
    units = UnitVocabulary(top_words["word"].combine_chunks(), num_buckets)
    clustering = cluster_units(
        _count_bigrams(texts, units), units.count(), classes, sweeps
    )

    words_per_bucket = -np.bincount(top_words["pool"].to_numpy(), minlength=num_buckets)
    for bucket, count in word_counts.groupBy("pool").agg(F.count("*")).collect():
        words_per_bucket[bucket] += count
    words_per_unit = np.concatenate([[0], words_per_bucket, np.ones(len(top_words))])
    words_per_class = np.bincount(clustering.classes, words_per_unit, classes)
    return ClassModel(word_counts, frequent_words, units, *clustering, words_per_class)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the log10 probability of each input row's text, including its end-of-text token.

    `score` and `perplexity` come from the class model, and `base_score` from a unigram baseline
    with add-0.5 smoothing. `n_known` counts how many of the `n_tokens` were seen in training. A
    null or empty text has only the end-of-text token. Duplicate rows and null ids are scored
    normally, and other columns are ignored.
    """
    vocab_size = model.class_words.sum() + (model.texts() > 0)
    log_normalizer = float(np.log10(model.tokens() + 0.5 * (vocab_size + 1)))
    with releasing_stashes() as retain:
        partial_scores = checkpoint_to_parquet(_score_frequent_words(docs, model))
        rare_scores = _score_rare_words(
            partial_scores.select("row_number", F.inline("rare")), model
        )

        def total(col_name: str) -> Column:
            return F.col(col_name) + F.coalesce(f"rare_{col_name}", F.lit(0))

        return retain(
            partial_scores.join(rare_scores, "row_number", "left").select(
                "doc_id",
                "n_tokens",
                total("n_known").alias("n_known"),
                (total("base_score") - F.col("n_tokens") * log_normalizer).alias(
                    "base_score"
                ),
                total("score").alias("score"),
                F.pow(10.0, -total("score") / F.col("n_tokens")).alias("perplexity"),
            )
        )


def _split_lowercase_words(batch: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(batch["text"]))


def _assign_suffix_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -3).dictionary_encode()
    return (hash_strings(suffixes.dictionary) % np.uint64(num_buckets)).astype(
        np.int32
    )[suffixes.indices]


def _insert_boundaries(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Map each word to its value and insert `BOUNDARY_ID` before, between and after the texts."""
    return np.insert(values[words.codes], words.bounds, BOUNDARY_ID)


def _count_words(texts: DataFrame, num_buckets: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = _split_lowercase_words(batch)
        return pa.table({"word": words.vocabulary, "count": np.bincount(words.codes)})

    def count_partition(batches: Batches) -> Iterator[Arrays]:
        for tables in batched(map(count_batch, split_batches(batches, "text")), 4):
            grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
            for batch in grouped.aggregate([("count", "sum")]).to_batches():
                words = batch["word"]
                yield {
                    "word": words,
                    "pool": _assign_suffix_buckets(words, num_buckets),
                    "count": batch["count_sum"],
                }

    partial_counts = map_batches(
        texts, count_partition, {"word": "string", "pool": "int", "count": "bigint"}
    )
    return partial_counts.groupBy("word", "pool").agg(F.sum("count").alias("count"))


def _collect_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` frequent words. A count histogram finds the cutoff without a sort."""
    count_bin = F.floor(4 * F.log2("count"))
    histogram = sorted(
        word_counts.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(num_words for _, num_words in histogram)
    selected_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    frequent_words = word_counts.filter(
        count_bin >= F.lit(min(selected_bins, default=None))
    )
    return frequent_words.select("word", "count").toArrow().combine_chunks()


def _count_bigrams(texts: DataFrame, units: UnitVocabulary) -> DataFrame:
    def to_unit_ids(batch: pa.RecordBatch) -> np.ndarray:
        words = _split_lowercase_words(batch)
        return _insert_boundaries(units.of(words.vocabulary), words)[1:]

    def count_partition(batches: Batches) -> Iterator[Arrays]:
        for id_arrays in batched(map(to_unit_ids, split_batches(batches, "text")), 6):
            yield from count_unit_bigrams(
                np.insert(np.concatenate(id_arrays), 0, BOUNDARY_ID), units.count()
            )

    return map_batches(texts, count_partition, BIGRAM_SCHEMA)


def _score_frequent_words(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score all class transitions and the frequent words, listing the remaining words in `rare`."""
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(model.frequent)
    units = model.units
    classes = model.classes
    log_transitions = model.log_steps()
    num_texts = model.texts()

    def score_batch(batch: pa.RecordBatch) -> Arrays:
        words = _split_lowercase_words(batch)
        word_classes = classes[units.of(words.vocabulary)].astype(np.int32)
        class_ids = _insert_boundaries(word_classes, words)
        token_offsets = words.bounds + np.arange(len(words.bounds))
        transition_scores = segment_sums(
            log_transitions[class_ids[:-1], class_ids[1:]], token_offsets
        )
        counts = _lookup_counts(broadcast_counts.value, words.vocabulary)
        is_frequent = counts > 0

        def sum_log_weights(weights: np.ndarray) -> np.ndarray:
            return words.totals(pa.array(np.log10(np.where(is_frequent, weights, 1))))

        return {
            "row_number": batch["row_number"],
            "doc_id": batch["doc_id"],
            "n_tokens": words.counts() + 1,
            "n_known": words.totals(pa.array(is_frequent)) + (num_texts > 0),
            "base_score": sum_log_weights(counts + 0.5) + np.log10(num_texts + 0.5),
            "score": sum_log_weights(counts - DISCOUNT) + transition_scores,
            "rare": _build_word_lists(words, ~is_frequent, word_classes),
        }

    def score_partition(batches: Batches) -> Iterator[Arrays]:
        return map(score_batch, split_batches(batches, "text"))

    numbered_docs = select_id_and_text(docs).withColumn(
        "row_number", F.monotonically_increasing_id()
    )
    return map_batches(numbered_docs, score_partition, _PARTIAL_SCORE_SCHEMA)


def _lookup_counts(word_counts: pa.Table, words: pa.Array) -> np.ndarray:
    counts = np.zeros(len(words), np.int64)
    indices = pc.index_in(word_counts["word"], words)
    counts[indices.drop_null().to_numpy()] = (
        word_counts["count"].filter(indices.is_valid()).to_numpy()
    )
    return counts


def _build_word_lists(
    words: TokenizedTexts, is_selected: np.ndarray, classes: np.ndarray
) -> pa.ListArray:
    """List each text's distinct selected words with their occurrence counts and classes."""
    text_word_keys = (words.owners() << 32 | words.codes)[is_selected[words.codes]]
    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    text_indices, codes = np.divmod(unique_keys, 1 << 32)
    fields = words.vocabulary.take(codes), counts.astype(np.int32), classes[codes]
    entries = pa.StructArray.from_arrays(fields, ["word", "repeats", "class"])
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(np.arange(len(words.bounds))), entries
    )


def _score_rare_words(rare_words: DataFrame, model: ClassModel) -> DataFrame:
    train_count = F.coalesce("count", F.lit(0))
    occurrences = F.col("repeats")
    unseen_weight = F.lit(model.unseen_weights())[F.col("class")]
    weight = F.when(train_count > 0, train_count - DISCOUNT).otherwise(unseen_weight)
    return (
        rare_words.join(model.word_counts.select("word", "count"), "word", "left")
        .groupBy("row_number")
        .agg(
            F.sum(F.when(train_count > 0, occurrences)).alias("rare_n_known"),
            F.sum(occurrences * F.log10(train_count + 0.5)).alias("rare_base_score"),
            F.sum(occurrences * F.log10(weight)).alias("rare_score"),
        )
    )
