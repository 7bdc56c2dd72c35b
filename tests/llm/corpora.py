"""Small test corpora. All texts are synthetic."""

import os
import random
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm.corpus import DOCUMENT_SCHEMA
from quotelake.llm.tokens import DEFAULT_TOKENIZER
from tests.builders import arrow_table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key row value name position width size start length piece offset draw lane part shard slot "
    "block bucket node root kept score count word digest payload bytes rank sequence_id toxic "
    "salt copy"
).split()

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def random_text(seed: int, num_words: int) -> str:
    """Generate pseudorandom words with occasional line breaks."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne pu ra se ti vo zu é ß".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice("           \n") for word in words).strip()


def edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows with nulls, empty and very long texts, and duplicate IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "One  TWO\tthree\nfour"),
        (
            6,
            "naïve ΟΔΟΣ İ e \u0301 漢字 🙂 a\xa0b c\x1cd \x00 <|endoftext|> it's 12.5%",
        ),
        (7, random_text(7, 30_000)),
        (8, "x" * 20_000),
        (9, random_text(9, 60)),
        (9, random_text(9, 60)),
        (10, random_text(10, 40)),
        (10, random_text(11, 45)),
        (None, random_text(12, 50)),
        (None, None),
        (-(2**63), random_text(13, 20)),
        (2**63 - 1, random_text(14, 20)),
    ]


def document_table(rows: list[tuple]) -> pa.Table:
    """Build a document table from (doc_id, text[, source]) tuples. Other columns are null."""
    return arrow_table(
        DOCUMENT_SCHEMA, (dict(zip(("doc_id", "text", "source"), row)) for row in rows)
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a partitioned document DataFrame with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(document_table(rows)).repartition(partitions)
    return docs_df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("other")))


def write_input_tables(data_dir, **tables: pa.Table) -> str:
    """Write Arrow tables as Parquet query inputs and return the data directory."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def get_fold(doc_id: int | None, num_folds: int) -> int | None:
    """Return the hash-based fold for a document ID, or None if the ID is null."""
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_text(
    text: str | None, eos_id: int, name: str = DEFAULT_TOKENIZER
) -> list[int]:
    """Encode the whole text directly with the tokenizer and append the EOS token ID."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids + [eos_id]


def as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))
