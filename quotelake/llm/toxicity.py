"""Toxicity scoring and toxic span detection with a linear-chain conditional random field (CRF).

The CRF is fitted on a bounded sample of labelled texts and has a few thousand parameters. Scoring
is a single pass over the corpus with no shuffle: forward-backward gives each word's probability of
being toxic, consecutive likely words become spans, and the summed probabilities give the score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    Arrays,
    Batches,
    map_batches,
    map_texts,
    segment_sums,
    split_batches,
)
from quotelake.llm.corpus import (
    sample_documents,
    select_id_and_text,
    is_held_out,
    read_documents,
    read_labels,
    text_or_empty,
)
from quotelake.llm.toxic_tagger import ToxicityTagger, fit_tagger, infer_tags
from quotelake.llm.words import (
    TokenizedTexts,
    split_words,
    find_true_runs,
    find_word_offsets,
)
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet

TOXICITY_THRESHOLD = 0.7
NUM_FOLDS = 3

# Training sample limits, applied separately to the toxic and clean classes.
MAX_SAMPLE_TEXTS = 1500
MAX_SAMPLE_BYTES = 5 << 20

SCORE_SCHEMA = {"score": "double", "spans": "array<struct<start: int, end: int>>"}

_TAGGER_SCHEMA = {
    "features": "array<bigint>",
    "weights": "array<double>",
    "bias": "double",
    "coupling": "double",
    "calibration": "array<double>",
}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the held-out fold."""
    docs = read_documents(spark, data_dir)
    tagger = fit_from_labels(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, tagger).select(
        "doc_id",
        is_held_out(NUM_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json("spans").alias("spans"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_labels(spark, data_dir).filter(~is_held_out(NUM_FOLDS))


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_SAMPLE_TEXTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityTagger:
    """Fit a tagger on document-level `toxic` labels (1 or 0), inferring the word-level tags.

    Samples at most `max_texts` distinct, untruncated texts and `max_bytes` in total per class.
    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Unless both
    classes are present, the tagger flags nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic") == 1).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, clean = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_texts)
        for label in (True, False)
    )
    with releasing_stashes():
        examples = checkpoint_to_parquet(
            select_id_and_text(docs).join(F.broadcast(toxic.union(clean)), "doc_id")
        )
        return _fit(_stratified_sample(examples, max_texts, max_bytes))


def fit_from_spans(
    annotated: DataFrame,
    max_texts: int = MAX_SAMPLE_TEXTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityTagger:
    """Fit a tagger on rows of `text` and annotated `spans`, typed as in `SCORE_SCHEMA`.

    A word is toxic if it overlaps a span, and a text without spans is clean. The sample is bounded
    as in `fit_from_labels`. For duplicate texts, only one annotation is used.
    """
    has_spans = (F.size("spans") > 0).eqNullSafe(True)
    examples = annotated.select(text_or_empty(), "spans", has_spans.alias("toxic"))
    sample_keys = F.broadcast(_stratified_sample(examples, max_texts, max_bytes))
    sample = examples.join(sample_keys, ["text", "toxic"], "semi")
    return _fit(sample.groupBy("text", "toxic").agg(F.max("spans").alias("spans")))


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return `doc_id`, `score` and toxic `spans` for every input row, including duplicates.

    A span is a half-open code point range [`start`, `end`) covering consecutive words with a toxic
    probability above 0.5. Scoring uses only the text. Null or empty texts get no spans and the
    baseline score of a text with no evidence of toxicity.
    """

    def score_batch(texts: pa.Array) -> Arrays:
        words = split_words(texts)
        marginals = tagger.tag(words)
        return {
            "score": tagger.score(words, marginals),
            "spans": _extract_toxic_spans(texts, words, marginals),
        }

    return map_texts(select_id_and_text(docs), score_batch, SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            words = split_words(batch["text"])
            yield batch.filter(tagger.score(words, tagger.tag(words)) < threshold)

    return docs.mapInArrow(filter_batches, docs.schema)


def _stratified_sample(
    examples: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    def sample_class(label: bool) -> DataFrame:
        texts = sample_documents(
            examples.filter(F.col("toxic") == label), max_texts, max_bytes
        )
        return texts.withColumn("toxic", F.lit(label))

    return sample_class(True).union(sample_class(False))


def _fit(sample: DataFrame) -> ToxicityTagger:
    """Fit a tagger on a bounded sample in a single task, using the `spans` column if present."""

    def fit_partition(batches: Batches) -> Iterator[Arrays]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by("toxic").sort_by("text")
        words = split_words(table["text"].combine_chunks())
        is_toxic = table["toxic"].to_numpy()
        has_spans = "spans" in table.column_names
        tags = (
            _spans_to_tags(table, words) if has_spans else infer_tags(words, is_toxic)
        )
        tagger = fit_tagger(words, tags, is_toxic)
        fields = vars(tagger) | {"features": tagger.features.view(np.int64)}
        yield {name: [value] for name, value in fields.items()}

    model_rows = map_batches(
        sample.repartition(1), fit_partition, _TAGGER_SCHEMA
    ).collect()
    features, weights, *other_params = model_rows[0] if model_rows else ([], [])
    return ToxicityTagger(
        np.array(features, np.int64).view(np.uint64), np.array(weights), *other_params
    )


def _spans_to_tags(table: pa.Table, words: TokenizedTexts) -> np.ndarray:
    tags = np.zeros(len(words.codes), bool)
    for first_word, row in zip(words.bounds, table.to_pylist()):
        starts, ends = find_word_offsets(row["text"])
        for span in row["spans"] or ():
            overlaps = (span["start"] < ends) & (starts < span["end"])
            tags[first_word + np.flatnonzero(overlaps)] = True
    return tags


def _extract_toxic_spans(
    texts: pa.Array, words: TokenizedTexts, marginals: np.ndarray
) -> list[list[tuple[int, int]]]:
    tags = marginals > 0.5
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(segment_sums(tags, words.bounds)):
        row_tags = tags[words.bounds[row] : words.bounds[row + 1]]
        (run_starts, run_ends), (starts, ends) = find_true_runs(
            row_tags
        ), find_word_offsets(texts[row].as_py())
        spans[row] = list(zip(starts[run_starts].tolist(), ends[run_ends - 1].tolist()))
    return spans
