"""Corpus schemas and readers, with helpers for keying, sampling and filtering rows."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.schemas import Columns, to_ddl
from quotelake.sources.inputs import input_location

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return _read(spark, data_dir, "documents", DOCUMENT_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return _read(spark, data_dir, "labels", LABEL_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return _read(spark, data_dir, "pages", PAGE_SCHEMA)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def row_key(*extra_cols: str) -> Column:
    """Build a composite key from `doc_id` and a hash of the text and `extra_cols`.

    The hash distinguishes rows with duplicate or null ids, and the struct makes the join key
    null-safe. Its fields are nullable to match a stored key; otherwise joining the two would add
    a cast and an extra shuffle.
    """
    key = F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_cols))
    return key.cast("struct<doc_id: bigint, content_hash: bigint>")


def metadata_struct(struct_col: str) -> Column:
    """Cast a row struct to a string, with its `text` field replaced by an is-null flag."""
    return (
        F.col(struct_col)
        .withField("text", F.isnull(f"{struct_col}.text"))
        .cast("string")
    )


def is_held_out(num_folds: int) -> Column:
    """Flag holdout rows: CRC-32 of the id string modulo `num_folds` is 1. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per key, returning `key` and `row`, a struct of all input columns.

    Duplicates are dropped map-side before the shuffle. For each key, the row whose metadata sorts
    first as a string is kept.
    """
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(metadata_struct("row"))
    )
    return keyed_docs.withColumn("rank", rank).filter("rank = 1").drop("rank")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `row_key` found in the `key` column of `keys`."""
    return (
        deduplicate_by_key(docs, row_key())
        .join(keys.select("key"), "key", "semi")
        .select("row.*")
    )


def sample_documents(docs: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Deterministically sample distinct, untruncated texts, up to `max_texts` and `max_bytes`.

    Texts larger than a quarter of `max_bytes` are skipped.
    """
    texts = docs.select(text_or_empty()).filter(
        F.octet_length("text") <= max_bytes // 4
    )
    hashes = texts.select(
        F.xxhash64("text").alias("draw"), F.octet_length("text").alias("size")
    )
    candidates = hashes.distinct().orderBy("draw").limit(max_texts).collect()
    cumulative_bytes = accumulate(row["size"] for row in candidates)
    sampled_hashes = [
        row["draw"]
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    return texts.filter(
        F.xxhash64("text") <= F.lit(max(sampled_hashes, default=None))
    ).distinct()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _read(
    spark: SparkSession, data_dir: str, table_name: str, columns: Columns
) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).parquet(
        input_location(data_dir, table_name)
    )
