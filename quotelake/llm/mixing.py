"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into numbered blocks. A schedule assigns a block
to every slot of every output shard, and a join on the block number retrieves it. Blocks are only
lists of word spans until the text is materialized, so planning a mix shuffles no text.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.values import evaluate_once
from quotelake.llm.batches import Arrays, Batches, map_batches, map_texts
from quotelake.llm.corpus import (
    deduplicate_by_key,
    read_documents,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
)
from quotelake.llm.mix_schedule import SLOT_SCHEMA, Schedule, allocate_quotas
from quotelake.llm.repeats import salt_duplicates
from quotelake.llm.words import count_words
from quotelake.operators.joins import null_safe_join
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet

Weights = Mapping[str | None, float]
WeightFunction = Callable[[Sequence[str | None]], Weights]

BLOCK_WORDS = 256
SHARD_BLOCKS = 16_384

# Grouping keys for the spans sampled from one row in one epoch.
_OCCURRENCE_KEYS = "row_number", "epoch", "key", "salt"


class MixPlan(NamedTuple):
    """The sampling plan for a source mix.

    `documents` has each input row's `key`, `size`, `source`, `source_size` and `target`. `spans`
    has the word spans that fill each `shard` and `slot`: `length` words from `word_start` of a
    row, placed at `offset` in the block. Both identify the row by `row_number`.
    """

    documents: DataFrame
    spans: DataFrame


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the default mix samples from each document."""
    return count_sampled_words(plan_default_mix(read_documents(spark, data_dir)))


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 5, 2 and 1."""
    return plan_mix(
        docs, lambda sources: dict(zip(sources, cycle((5, 2, 1)))), 1.5, max_epochs=2
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights | WeightFunction,
    volume: float = 1.0,
    max_epochs: float = 2,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `volume` times the corpus word count, capping each source at `max_epochs`.

    `weights` maps sources to weights, or is a function that builds the mapping from the sources in
    code point order, nulls last. Sources without a weight are not sampled. Each source is within
    half a block of its target, and the plan depends only on the rows and the seed.

    Null is treated as a separate source. A null or empty text has size 0 and is never sampled. Null
    ids and duplicate rows are treated like any other row, ordering ties are broken by id and hash,
    and other columns are ignored. Empty input gives an empty mix.
    """
    spark = docs.sparkSession
    docs, salt_col = salt_duplicates(docs.select("doc_id", "source", text_or_empty()))
    texts = docs.select(
        row_key("source").alias("key"), F.col(salt_col).alias("salt"), "source", "text"
    )
    word_counts = map_texts(
        texts, lambda batch: {"size": count_words(batch)}, {"size": "bigint"}
    )
    with releasing_stashes() as retain:
        doc_sizes = checkpoint_to_parquet(word_counts)
        sources = _compute_source_targets(doc_sizes, weights, volume, max_epochs)
        doc_offsets = null_safe_join(
            _with_word_offsets(doc_sizes), spark.createDataFrame(sources), ["source"]
        )
        doc_offsets = retain(
            doc_offsets.withColumn("row_number", F.monotonically_increasing_id())
        )
    sizes = sources["source_size"].to_pylist()
    targets = sources["target"].to_pylist()
    schedule = Schedule.for_targets(sizes, targets, block_words, shard_blocks, seed)
    blocks = _split_into_blocks(doc_offsets, block_words)
    # Force a sort-merge join: the planner estimates one row per shard and would broadcast the slots.
    slots = _build_slots(spark, schedule).hint("merge")
    return MixPlan(doc_offsets, slots.join(blocks, ["source_index", "block"]))


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each input row's size, source size and target, and sampled word count (`taken`)."""
    sampled_counts = plan.spans.groupBy("row_number").agg(
        F.sum("length").alias("taken")
    )
    joined = plan.documents.join(sampled_counts, "row_number", "left").fillna(
        {"taken": 0}
    )
    return joined.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Materialize the mix as rows of the `docs` it was planned for, once per sampled epoch.

    A fully sampled document keeps its original text. Otherwise, each contiguous span of sampled
    words becomes a row, so the output holds exactly the words in the mix. Rows with the same id,
    text and source take their other columns from one of those duplicates.
    """
    starts = F.collect_list("word_start")
    ends = F.collect_list(F.col("word_start") + F.col("length"))
    occurrences = plan.spans.groupBy(*_OCCURRENCE_KEYS, "size").agg(
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
        (F.sum("length") == F.col("size")).alias("is_whole"),
    )
    texts = F.when(F.col("is_whole"), F.array("row.text")).otherwise(
        _extract_word_spans("starts", "ends")
    )
    joined = _join_document_rows(occurrences, docs, plan)
    excerpts = joined.select(
        F.col("row").dropFields("text").alias("row"), texts.alias("texts")
    )
    # A plain explode would add a filter for empty arrays, which evaluates the extraction twice.
    exploded = excerpts.select("row", F.explode_outer("texts").alias("text"))
    return exploded.select("row.*", "text").select(docs.columns)


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Materialize the mix as training blocks: `shard`, `slot`, `source`, `doc_ids` and `texts`."""
    end = (F.col("word_start") + F.col("length")).alias("word_end")
    span = F.struct("shard", "slot", "offset", "word_start", end)
    occurrences = plan.spans.groupBy(*_OCCURRENCE_KEYS).agg(
        F.collect_list(span).alias("spans")
    )
    texts = _extract_word_spans("spans.word_start", "spans.word_end").alias("text")
    parts = F.sort_array(F.collect_list(F.struct("spans.offset", "doc_id", "text")))
    return (
        _join_document_rows(occurrences, docs, plan)
        .select("key.doc_id", "row.source", "spans", texts)
        .select("doc_id", "source", F.inline(F.arrays_zip("spans", "text")))
        .groupBy("spans.shard", "spans.slot", "source")
        .agg(parts["doc_id"].alias("doc_ids"), parts["text"].alias("texts"))
    )


def _join_document_rows(
    occurrences: DataFrame, docs: DataFrame, plan: MixPlan
) -> DataFrame:
    """Join each occurrence to its document `row` on `key`.

    Heavily duplicated rows use a salted join to avoid skew: the row is replicated to as many salt
    buckets as there are shuffle partitions, and its occurrences are distributed among them. This
    shuffles the texts a second time, so it is skipped when no rows are salted.
    """
    unique_docs = deduplicate_by_key(docs, row_key("source"))
    if plan.documents.filter("salt IS NOT NULL").isEmpty():
        return unique_docs.join(occurrences, "key")
    salt_bucket = F.pmod(
        "salt", F.lit(get_shuffle_partitions(docs.sparkSession))
    ).alias("lane")
    replicated_docs = unique_docs.join(
        plan.documents.select("key", salt_bucket).distinct(), "key"
    )
    return null_safe_join(
        occurrences.select("*", salt_bucket).hint("merge"),
        replicated_docs,
        ["key", "lane"],
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Weights | WeightFunction,
    volume: float,
    max_epochs: float,
) -> pa.Table:
    """Compute each source's size and target. Collects one row per source, the size of the weights."""
    size_by_source = dict(doc_sizes.groupBy("source").sum("size").collect())
    sources = sorted(size_by_source, key=lambda source: (source is None, source or ""))
    sizes = [size_by_source[source] for source in sources]
    weight_by_source = weights(sources) if callable(weights) else weights
    source_weights = [weight_by_source.get(source, 0) for source in sources]
    return pa.table(
        {
            "source": pa.array(sources, pa.string()),
            "source_index": pa.array(range(len(sources)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(
                allocate_quotas(sizes, source_weights, volume * sum(sizes), max_epochs),
                "double",
            ),
        }
    )


def _with_word_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add `start`, each row's word offset within its source when sorted by hash.

    The prefix sum is split into hash ranges, so even a large source is spread across all tasks.
    """
    sort_hash = F.xxhash64("key", "salt")
    range_bits = get_shuffle_partitions(doc_sizes.sparkSession).bit_length() + 1
    bucketed = doc_sizes.withColumn("range", F.shiftright(sort_hash, 64 - range_bits))

    def sum_preceding_sizes(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    range_totals = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    range_start = sum_preceding_sizes(
        Window.partitionBy("source").orderBy("range")
    ).alias("range_start")
    offset_in_range = sum_preceding_sizes(
        Window.partitionBy("source", "range").orderBy(sort_hash, "key")
    )
    joined = null_safe_join(
        bucketed.withColumn("within", offset_in_range),
        range_totals.select("source", "range", range_start),
        ["source", "range"],
    )
    start = (F.col("range_start") + F.col("within")).alias("start")
    return joined.select("key", "salt", "source", "size", start)


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    start = F.col("start")
    end = F.col("start") + F.col("size")
    blocks = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    span_end = F.least(end, block_start + block_words)
    return (
        doc_offsets.filter("size > 0")
        .withColumn("block", F.explode(blocks))
        .select(
            "source_index",
            "block",
            (span_start - block_start).alias("offset"),
            "row_number",
            "key",
            "salt",
            "size",
            (span_start - start).alias("word_start"),
            (span_end - span_start).alias("length"),
        )
    )


def _build_slots(spark: SparkSession, schedule: Schedule) -> DataFrame:
    def generate_slots(batches: Batches) -> Iterator[Arrays]:
        shards = chain.from_iterable(batch["id"].to_pylist() for batch in batches)
        return map(schedule.slots, shards)

    num_partitions = max(1, min(schedule.shards(), get_shuffle_partitions(spark)))
    return map_batches(
        spark.range(schedule.shards(), numPartitions=num_partitions),
        generate_slots,
        SLOT_SCHEMA,
    )


def _extract_word_spans(starts_col: str, ends_col: str) -> Column:
    """Extract word spans from `row.text`, preserving the whitespace between words."""

    def extract_spans(words: Column) -> Column:
        def extract_span(start: Column, end: Column) -> Column:
            span_words = F.slice(
                words, (start + 1).cast("int"), (end - start).cast("int")
            )
            return F.btrim(F.array_join(span_words, ""), F.lit(" \t\n\v\f\r"))

        return F.zip_with(starts_col, ends_col, extract_span)

    return evaluate_once(
        F.regexp_extract_all("row.text", F.lit(r"\S+\s*"), 0), extract_spans
    )
