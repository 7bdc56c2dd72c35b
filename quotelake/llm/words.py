"""Tokenize batches of texts into flat arrays. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotelake.llm.batches import lengths_to_offsets, segment_sums

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, where text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`.

    String operations run once per distinct word. Indexing the results with `codes` maps them back
    to every occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum `vocab_values` (one value per vocabulary entry) over the words of each text."""
        values = vocab_values.to_numpy(zero_copy_only=False)
        return segment_sums(values[self.codes], self.bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words. Null texts produce no words."""
    word_lists = _split_on_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(_list_lengths(word_lists)),
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Return the number of words in each text."""
    return _list_lengths(_split_on_whitespace(texts))


def find_word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each word, in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using SplitMix64."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each sliding window of `window_size` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    # Empty texts and leading or trailing whitespace would otherwise produce empty words.
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
