"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is checkpointed to Parquet and read back by the next, so losing an executor never
triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.corpus import DOCUMENT_SCHEMA, read_documents
from quotelake.llm.exact_dedup import drop_exact_duplicates
from quotelake.llm.mixing import build_mixed_documents, plan_default_mix
from quotelake.llm.near_dedup import drop_near_duplicates
from quotelake.llm.packing import pack_documents, with_checksums
from quotelake.llm.toxicity import drop_toxic, fit_from_labels, read_training_labels
from quotelake.sources.scratch import releasing_stashes


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7. Null texts, empty texts and duplicate rows are kept."""
    tagger = fit_from_labels(docs, read_training_labels(spark, sf_dir))
    return drop_toxic(docs.select(*DOCUMENT_SCHEMA), tagger)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_SCHEMA))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity threshold 0.8).

    Texts with no words are never clustered and are kept, but identical rows are deduplicated.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_SCHEMA))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, excerpt or drop documents according to the default source mix.

    An id appears once per use. Texts with no words are dropped, and null counts as its own source.
    """
    docs = docs.select(*DOCUMENT_SCHEMA)
    mixed_docs = build_mixed_documents(docs, plan_default_mix(docs))
    return mixed_docs.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicate ids, into 4,096-token sequences.

    A null or empty text becomes a single end-of-text token.
    """
    return with_checksums(pack_documents(docs))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed token ids.

    Every stage ignores columns outside the document schema and returns no rows for empty input.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        with releasing_stashes() as checkpoint_result:
            docs = checkpoint_result(stage(spark, docs, sf_dir))
    return docs
