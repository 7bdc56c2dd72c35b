"""Shingling, MinHash signatures and sequential verification of candidate pairs.

The sequential test follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures are
compared in batches, and a pair is pruned once its posterior probability of reaching the threshold
is too low. The remaining pairs are compared on their full sets, so there are no false positives.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.words import hash_strings, hash_windows, mix64, split_words

NUM_HASHES = 256

# One batch of comparison results packs into a 32-bit integer.
HASHES_PER_BATCH = 32

_SHINGLE_BATCH_SIZE = 512

Numbers = TypeVar("Numbers")


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shingles = hash_windows(word_hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            text_shingles = np.sort(shingles[start : end - width + 1])
            yield text_shingles[
                np.append(True, text_shingles[1:] != text_shingles[:-1])
            ]
        else:
            yield hash_windows(word_hashes[start:end], max(end - start, 1))


class MinHasher:
    """Finds sets whose Jaccard similarity reaches a threshold.

    `miss_probability` is the false-negative budget. Half covers a pair at the threshold sharing no
    LSH band. The other half is split evenly across batches as the posterior cutoff for pruning.
    """

    def __init__(self, threshold: float, miss_probability: float):
        self.threshold = Fraction(str(threshold))
        self.band_rows = _max_band_width(threshold, miss_probability / 2)
        self.bands = NUM_HASHES // self.band_rows
        hash_counts = range(HASHES_PER_BATCH, NUM_HASHES + 1, HASHES_PER_BATCH)
        min_posterior = miss_probability / 2 / len(hash_counts)
        self.least_matches = [
            _min_required_matches(count, threshold, min_posterior)
            for count in hash_counts
        ]
        self._multipliers = mix64(np.arange(NUM_HASHES)) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum of each hash function over the set."""
        values = shingles.astype(np.uint32) | 1
        multipliers = self._multipliers.astype(np.uint32)
        min_hashes = np.full(NUM_HASHES, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            hashes = values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each signature. Keys differ across bands."""
        mixed = (signatures * self._multipliers)[:, : self.bands * self.band_rows]
        return mixed.reshape(-1, self.bands, self.band_rows).sum(axis=2).view(np.int64)

    def survivors(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` that pass the sequential test against `query_index`."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            hash_slice = slice(batch * HASHES_PER_BATCH, (batch + 1) * HASHES_PER_BATCH)
            is_match = (
                signatures[candidates, hash_slice]
                == signatures[query_index, hash_slice]
            )
            matches += np.bitwise_count(np.packbits(is_match).view(np.uint32))
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def reaches_threshold(self, intersection: Numbers, union: Numbers) -> Numbers:
        """Check `intersection / union >= threshold` for set sizes in integer arrays or columns."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def merge_labels(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Merge the components of similar sets, keeping the minimum label.

        Candidate pairs are sets on different `sides` that share a band. Pairs that already have
        the same label are skipped.
        """
        signatures = np.stack([*map(self.signature, sets)])
        sizes = np.array([*map(len, sets)])
        keys = self.band_keys(signatures)
        bit_matrix = _to_bit_matrix(sets)
        labels = labels.copy()
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(
                (labels[:i] != labels[i]) & (sides[:i] != sides[i])
            )
            shares_band = (keys.take(candidates, axis=0) == keys[i]).any(axis=1)
            candidates = self.survivors(signatures, i, candidates[shares_band])
            overlap = np.bitwise_count(bit_matrix[candidates] & bit_matrix[i]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                self.reaches_threshold(overlap, sizes[candidates] + sizes[i] - overlap)
            ]
            if len(matches):
                labels_to_merge = np.unique(np.append(labels[matches], labels[i]))
                labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                    labels_to_merge[0]
                )
        return labels


def _to_bit_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per shingle found in at least two sets."""
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    rows = np.repeat(np.arange(len(sets)), [*map(len, sets)])[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.int64)
    np.add.at(bits.ravel(), rows * bits.shape[1] + (columns >> 6), 1 << (columns & 63))
    return bits.view(np.uint64)


def _max_band_width(threshold: float, miss_probability: float) -> int:
    valid_widths = [
        rows
        for rows in range(1, NUM_HASHES + 1)
        if (1 - threshold**rows) ** (NUM_HASHES // rows) <= miss_probability
    ]
    if not valid_widths or not 0 < threshold <= 1:
        raise ValueError(
            f"{NUM_HASHES} hashes cannot find a similarity of {threshold} that surely"
        )
    return max(valid_widths)


def _min_required_matches(
    num_hashes: int, threshold: float, min_posterior: float
) -> int:
    """Return the fewest matches for which P(similarity >= threshold) is at least `min_posterior`.

    After `m` matches a uniform prior becomes Beta(m + 1, num_hashes - m + 1). Its mass above the
    threshold equals the CDF of Binomial(num_hashes + 1, threshold) at `m`.
    """
    trials = num_hashes + 1
    binomial_pmf = (
        math.comb(trials, matches)
        * threshold**matches
        * (1 - threshold) ** (trials - matches)
        for matches in range(num_hashes)
    )
    return sum(posterior < min_posterior for posterior in accumulate(binomial_pmf))
