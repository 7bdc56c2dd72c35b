"""Pack tokenized documents into training sequences by bounded-space online best-fit bin packing.

Only documents longer than a sequence are split, so all others keep their full context. Each piece
goes into the open sequence with the tightest fit. When too many are open, the fullest is closed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    Arrays,
    Batches,
    lengths_to_offsets,
    map_batches,
    segments_to_binary,
    split_batches,
)
from quotelake.llm.corpus import (
    select_id_and_text,
    read_documents,
    get_shuffle_partitions,
)
from quotelake.llm.repeats import salt_duplicates
from quotelake.llm.tokens import EncodeFunction, read_tokenizer, broadcast_encoder

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
MAX_OPEN_BINS = 1024

# Minimum text size per task, because every task leaves its final sequences partially filled.
LEAST_TASK_BYTES = 8 << 20

PACKED_PIECE_SCHEMA = {
    "doc_id": "bigint",
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
    "token_ids": "binary",
}


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return each piece's position."""
    return with_checksums(pack_documents(read_documents(spark, data_dir))).drop(
        "token_ids"
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    open_bins: int = MAX_OPEN_BINS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append `end_id`, split every `capacity` tokens and pack the pieces.

    The texts are shuffled once and sorted by hash, so every task sees an even mix of lengths and
    the result does not depend on the input partitioning. Token ids are never shuffled.

    A null or empty text gives one piece containing only `end_id`. Duplicate rows are each packed,
    null ids are preserved, and ties in piece length are broken by hash. Empty input gives empty
    output, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    encode = broadcast_encoder(spark, read_tokenizer(tokenizer_path), end_id)

    def pack_partition(batches: Batches) -> Iterator[Arrays]:
        bins = OpenBins(capacity, open_bins)
        for batch in split_batches(batches, "text"):
            pieces = _cut(batch, encode, capacity)
            bin_ids, offsets = bins.place_longest_first(pieces["length"])
            sequence_ids = TaskContext.get().partitionId() << 32 | bin_ids
            yield {**pieces, "sequence_id": sequence_ids, "offset": offsets}

    [total_bytes] = docs.agg(F.sum(F.octet_length("text") + 1)).first()
    num_partitions = min(
        math.ceil((total_bytes or 1) / LEAST_TASK_BYTES), get_shuffle_partitions(spark)
    )
    docs, salt_col = salt_duplicates(docs)
    row_hash = F.xxhash64("doc_id", "text", salt_col)
    return map_batches(
        docs.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash),
        pack_partition,
        PACKED_PIECE_SCHEMA,
    )


def with_checksums(packed: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so a data loader can verify the token ids."""
    columns = list(PACKED_PIECE_SCHEMA)
    return packed.select(
        *columns[:4], F.crc32("token_ids").alias("ids_crc32"), *columns[4:]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences, keeping each piece's doc id and offset."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            token_ids.alias("token_ids"),
        )
    )


class OpenBins:
    """A best-fit bin packer that keeps at most `max_open_bins` bins open.

    Bit `s` of a bitmask is set when some bin has exactly `s` free space, so finding the best fit or
    the fullest bin takes a single lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._spaces = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} does not fit into {self._capacity}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self._open > self._limit:
            self._take(_lowest_set_bit(self._spaces))
        return bin_id, self._capacity - free_space

    def place_longest_first(self, lengths: np.ndarray) -> np.ndarray:
        """Place a batch of items by decreasing length, so short items fill the remaining gaps."""
        order = np.argsort(-lengths, kind="stable")
        placements = np.empty((2, len(lengths)), np.int64)
        placements.T[order] = [*map(self.place, lengths[order].tolist())]
        return placements

    def _put(self, number: int, free_space: int) -> None:
        self._bins_with[free_space].append(number)
        self._spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        if len(self._bins_with[free_space]) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return self._bins_with[free_space].pop()


def _cut(batch: pa.RecordBatch, encode: EncodeFunction, capacity: int) -> Arrays:
    token_ids, doc_offsets = encode(batch["text"])
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_offsets = np.append(
        doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": np.diff(piece_offsets),
        "token_ids": segments_to_binary(token_ids, piece_offsets),
    }


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
