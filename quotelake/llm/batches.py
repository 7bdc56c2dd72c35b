"""Run NumPy and Arrow code over each partition in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.schemas import Columns, to_ddl

# Arrays derived from a slice of texts use 10 to 30 times its size in memory.
SLICE_BYTES = 3 << 20

Batches = Iterator[pa.RecordBatch]
Arrays = Mapping[str, object]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Arrays]], columns: Columns
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield arrays keyed by column name."""
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for arrays in func(batches):
            yield pa.RecordBatch.from_pydict(arrays, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Arrays], columns: Columns
) -> DataFrame:
    """Replace `text` with the columns `func` derives from it, one output row per input row."""
    passthrough_cols = {name: dtype for name, dtype in df.dtypes if name != "text"}

    def process_partition(batches: Batches) -> Iterator[Arrays]:
        for batch in split_batches(batches, "text"):
            yield {name: batch[name] for name in passthrough_cols} | dict(
                func(batch["text"])
            )

    return map_batches(df, process_partition, {**passthrough_cols, **columns})


def split_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches into slices with at most `SLICE_BYTES` in `column`, excluding the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in runs(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES):
            yield batch.slice(start, end - start)
            # Arrow's pool retains freed memory. Release it so NumPy can use it.
            pa.default_memory_pool().release_unused()


def iter_groups(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Lazily yield `(key, batches)` per group. Input must be sorted by the integer `column`."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy()
            for start, end in runs(keys):
                yield int(keys[start]), batch.slice(start, end - start)

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def runs(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the `(start, end)` offsets of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)]) if len(values) else ()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by `offsets`. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the segments delimited by `offsets`."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
