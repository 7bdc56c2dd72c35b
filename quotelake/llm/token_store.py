"""Store token ids in binary files, compressing each document separately with a shared dictionary.

Short documents compress poorly on their own, while a large block must be fully decompressed to read
one document. A zstandard dictionary trained on token id arrays gives small, random-access frames.

A store is a directory containing:

- `dictionary.zstd`.
- `part-<n>.tokens`, sorted by ascending `doc_id`. Each file has a header (`HEADER_FORMAT`), one
  zstandard frame per document, one index entry (`INDEX_ENTRY_DTYPE`) per document, and a footer
  (`FOOTER_FORMAT`). All numbers are little-endian.
- `manifest.json`, which lists the part files. It is written last and acts as the commit marker.
"""

import json
import os
import struct
from collections.abc import Collection, Iterator
from hashlib import sha256
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    SLICE_BYTES,
    Arrays,
    Batches,
    lengths_to_offsets,
    map_batches,
    map_texts,
    runs,
    segments_to_binary,
    split_batches,
)
from quotelake.llm.corpus import sample_documents, select_id_and_text, read_documents
from quotelake.llm.repeats import salt_duplicates
from quotelake.llm.storage import (
    create_file,
    create_output_dir,
    open_file,
    part_file_name,
)
from quotelake.llm.tokens import (
    TOKEN_ID_DTYPE,
    EncodeFunction,
    get_max_token_id,
    read_tokenizer,
    broadcast_encoder,
)
from quotelake.sources.files import Folder
from quotelake.sources.scratch import create_scratch_folder

EOS_TOKEN_ID = 2
COMPRESSION_LEVEL = 3

DICTIONARY = "dictionary.zstd"
MANIFEST = "manifest.json"
MAGIC = b"QLTOKEN1"

# Magic bytes, bytes per token id and the SHA-256 of the dictionary.
HEADER_FORMAT = "<8sB32s"
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
# Byte offset of the index and its entry count.
FOOTER_FORMAT = "<QQ"

PART_SCHEMA = {
    "name": "string",
    "first_id": "bigint",
    "last_id": "bigint",
    "n_tokens": "bigint",
}
STORED_DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "stored_bytes": "bigint",
    "token_ids": "binary",
}


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count, checksum and size."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_store(read_documents(spark, data_dir), folder)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    stored = read_token_store(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", checksum, "stored_bytes")


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
    dictionary_bytes: int = 112 << 10,
    max_sample_docs: int = 4000,
    max_sample_bytes: int = 8 << 20,
) -> None:
    """Tokenize all rows, append `eos_id` to each, and write them to a new store.

    The dictionary is trained on a sample limited by `max_sample_docs` and `max_sample_bytes`.
    Documents are range-partitioned by id in a single shuffle, and each task writes one part file.

    Null or empty text is stored as just the EOS token. Null ids sort first, ties on id are broken
    by a hash of the text, and duplicate rows are preserved. Empty input produces a store with no
    part files. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    folder = create_output_dir(spark, location)
    definition = read_tokenizer(tokenizer_path)
    encode = broadcast_encoder(spark, definition, eos_id)
    id_dtype = np.dtype(
        "<u2" if max(get_max_token_id(definition), eos_id) < 1 << 16 else "<u4"
    )
    sample = sample_documents(docs, max_sample_docs, max_sample_bytes)
    dictionary = _train_dictionary(sample, encode, id_dtype, dictionary_bytes)
    with create_file(f"{folder}/{DICTIONARY}") as file:
        file.write(dictionary)

    def write_partition(batches: Batches) -> Iterator[Arrays]:
        slices = split_batches(batches, "text")
        if (first := next(slices, None)) is not None:
            yield _write_part(
                chain([first], slices), folder, encode, id_dtype, dictionary
            )

    docs, salt_col = salt_duplicates(docs)
    sort_keys = "doc_id", F.xxhash64("text"), salt_col
    sorted_df = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    parts = sorted(map_batches(sorted_df, write_partition, PART_SCHEMA).collect())
    starts = lengths_to_offsets([part["n_tokens"] for part in parts]).tolist()
    manifest = {
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": sha256(definition.encode()).hexdigest(),
        "end_id": eos_id,
        "n_tokens": starts[-1],
        "parts": [
            {**part.asDict(), "start": start} for part, start in zip(parts, starts)
        ],
    }
    with create_file(f"{folder}/{MANIFEST}") as file:
        file.write(json.dumps(manifest).encode())


def read_token_store(
    spark: SparkSession, location: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a token store, optionally filtered by `doc_ids`, with one task per part file.

    `start` is the document's global token offset, and `token_ids` holds little-endian uint32
    values. With `doc_ids`, only the relevant part files are opened and only matching frames are
    decompressed. A corrupt frame or a mismatched dictionary raises an error.
    """
    folder = Folder.at(spark, location).url
    with open_file(f"{folder}/{MANIFEST}") as file:
        parts = json.load(file)["parts"]
    with open_file(f"{folder}/{DICTIONARY}") as file:
        dictionary = file.read()
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    if requested_ids is not None:
        parts = [part for part in parts if _may_contain_ids(part, requested_ids)]

    def read_partition(batches: Batches) -> Iterator[Arrays]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{part['name']}") as file:
                yield from _read_part(file, part["start"], dictionary, requested_ids)

    schema = pa.schema({"name": pa.string(), "start": pa.int64()})
    parts_df = spark.createDataFrame(pa.Table.from_pylist(parts, schema))
    return map_batches(
        parts_df.repartition(max(len(parts), 1)), read_partition, STORED_DOCUMENT_SCHEMA
    )


def _train_dictionary(
    sample: DataFrame, encode: EncodeFunction, id_dtype: np.dtype, size: int
) -> bytes:
    def serialize(texts: pa.Array) -> Arrays:
        ids, offsets = encode(texts)
        return {"ids": segments_to_binary(ids.astype(id_dtype), offsets)}

    arrays = sorted(
        map_texts(sample, serialize, {"ids": "binary"}).toArrow()["ids"].to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            size, arrays, k=64, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # With too few samples to train on, fall back to using them as a raw content dictionary.
        return b"".join(arrays)[-size:]


def _write_part(
    batches: Batches,
    folder: str,
    encode: EncodeFunction,
    id_dtype: np.dtype,
    dictionary: bytes,
) -> Arrays:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    name, entries = part_file_name("tokens"), []
    with create_file(f"{folder}/{name}") as file:
        file.write(
            struct.pack(
                HEADER_FORMAT, MAGIC, id_dtype.itemsize, sha256(dictionary).digest()
            )
        )
        for batch in batches:
            ids, offsets = encode(batch["text"])
            frames = [
                *map(compressor.compress, np.split(ids.astype(id_dtype), offsets[1:-1]))
            ]
            batch_entries = np.zeros(len(batch), INDEX_ENTRY_DTYPE)
            batch_entries["doc_id"] = batch["doc_id"].fill_null(0)
            batch_entries["has_id"] = batch["doc_id"].is_valid()
            batch_entries["size"], batch_entries["n_tokens"] = [
                *map(len, frames)
            ], np.diff(offsets)
            batch_entries["offset"] = (
                file.tell() + lengths_to_offsets(batch_entries["size"])[:-1]
            )
            entries.append(batch_entries)
            file.write(b"".join(frames))
        index = np.concatenate(entries)
        file.write(
            index.tobytes() + struct.pack(FOOTER_FORMAT, file.tell(), len(index))
        )
    doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    return {
        "name": [name],
        "first_id": doc_ids[:1],
        "last_id": doc_ids[-1:],
        "n_tokens": [int(index["n_tokens"].sum())],
    }


def _read_part(
    file: BinaryIO,
    base_offset: int,
    dictionary: bytes,
    requested_ids: np.ndarray | None,
) -> Iterator[Arrays]:
    magic, bytes_per_id, digest = _read_struct(HEADER_FORMAT, file)
    if magic != MAGIC or digest != sha256(dictionary).digest():
        raise ValueError("a part was not written with the dictionary of its store")
    index = _read_index(file)
    token_offsets = base_offset + lengths_to_offsets(index["n_tokens"])[:-1]
    if requested_ids is not None:
        is_requested = index["has_id"] & np.isin(index["doc_id"], requested_ids)
        index = index[is_requested]
        token_offsets = token_offsets[is_requested]
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    def decompress_frame(offset: int, size: int) -> bytes:
        file.seek(offset)
        return decompressor.decompress(file.read(size))

    for start, end in runs(
        lengths_to_offsets(index["n_tokens"])[:-1]
        * TOKEN_ID_DTYPE.itemsize
        // SLICE_BYTES
    ):
        entries = index[start:end]
        data = b"".join(
            map(decompress_frame, entries["offset"].tolist(), entries["size"].tolist())
        )
        ids = np.frombuffer(data, f"<u{bytes_per_id}").astype(TOKEN_ID_DTYPE)
        yield {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
            "start": token_offsets[start:end],
            "n_tokens": entries["n_tokens"].astype(np.int64),
            "stored_bytes": entries["size"].astype(np.int64),
            "token_ids": segments_to_binary(
                ids, lengths_to_offsets(entries["n_tokens"])
            ),
        }


def _read_index(file: BinaryIO) -> np.ndarray:
    file.seek(-struct.calcsize(FOOTER_FORMAT), os.SEEK_END)
    offset, count = _read_struct(FOOTER_FORMAT, file)
    file.seek(offset)
    return np.frombuffer(
        file.read(count * INDEX_ENTRY_DTYPE.itemsize), INDEX_ENTRY_DTYPE, count
    )


def _read_struct(fmt: str, file: BinaryIO) -> tuple:
    return struct.unpack(fmt, file.read(struct.calcsize(fmt)))


def _may_contain_ids(part: dict, doc_ids: np.ndarray) -> bool:
    first, last = part["first_id"], part["last_id"]
    return first is not None and doc_ids.searchsorted(first) < doc_ids.searchsorted(
        last, "right"
    )
