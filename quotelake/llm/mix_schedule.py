"""Deterministically assign source blocks to shard slots from a seed.

Any task can compute any shard independently, so the assignments are never stored or broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from quotelake.llm.batches import Arrays, lengths_to_offsets
from quotelake.llm.words import mix64

SLOT_SCHEMA = {
    "shard": "bigint",
    "slot": "bigint",
    "source_index": "bigint",
    "epoch": "bigint",
    "block": "bigint",
}

_FEISTEL_ROUNDS = 4


def allocate_quotas(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed among the other sources until none exceeds its cap.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("a weight cannot be negative")
    limits = [Fraction(max_epochs) * size for size in sizes]
    weights, targets = [*map(Fraction, weights)], [0.0] * len(sizes)
    remaining_total = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: limits[index] / weights[index]
    ):
        target = min(remaining_total * weights[index] / remaining_weight, limits[index])
        targets[index] = float(target)
        remaining_total = remaining_total - target
        remaining_weight = remaining_weight - weights[index]
    return targets


@dataclass(frozen=True)
class Schedule:
    """Samples `quotas[s]` blocks from source `s` of `sizes[s]` words, `shard_blocks` per shard.

    An epoch is one pass over a source. Each epoch reshuffles the full blocks and ends with the
    trailing partial block, if there is one.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @classmethod
    def for_targets(
        cls,
        sizes: Sequence[int],
        targets: Sequence[float],
        block_words: int,
        shard_blocks: int,
        seed: int,
    ) -> "Schedule":
        """Build a schedule that is within half a block of every source's target."""
        quotas = []
        for size, target in zip(sizes, targets):
            epochs, remainder = divmod(target, size or 1)
            quotas.append(
                int(epochs) * -(-size // block_words) + round(remainder / block_words)
            )
        arrays = np.array(sizes, np.int64), np.array(quotas, np.int64)
        return cls(*arrays, block_words, shard_blocks, seed)

    def shards(self) -> int:
        """Return the number of shards. Only the last may be partially filled."""
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def slots(self, shard: int) -> Arrays:
        """Return one shard's slot assignments as `SLOT_SCHEMA` columns."""
        counts, preceding_counts = self._source_counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        sample_indices = (
            np.arange(len(sources))
            + (preceding_counts - lengths_to_offsets(counts)[:-1])[sources]
        )
        sizes = self.sizes[sources]
        epochs, blocks = np.divmod(sample_indices, -(-sizes // self.block_words))
        num_full_blocks = sizes // self.block_words
        keys = mix64(mix64(sources << 32 | epochs) + np.uint64(self.seed))
        is_full = blocks < num_full_blocks
        blocks[is_full] = permute(
            blocks[is_full], num_full_blocks[is_full], keys[is_full]
        )
        return {
            "shard": np.full(len(sources), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(len(sources)),
            "source_index": sources,
            "epoch": epochs,
            "block": blocks,
        }

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for `shard` and for all preceding shards combined.

        Bisects the shard range, splitting the quotas between the halves at each step. Each split
        is seeded by its range, so all shards in that range reproduce the same sample.
        """
        low, high = 0, self.shards()
        counts = self.quotas
        preceding_counts = np.zeros_like(self.quotas)
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                rng, (mid - low) * self.shard_blocks, counts
            )
            if shard < mid:
                high, counts = mid, left_counts
            else:
                low = mid
                counts = counts - left_counts
                preceding_counts = preceding_counts + left_counts
        return counts, preceding_counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the index
    is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = mix64(
                keys[pending]
                + right * np.uint64(_FEISTEL_ROUNDS)
                + np.uint64(round_index)
            )
            left, right = right, left ^ (round_hash & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to `quotas`, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while remaining_slots := num_slots - counts.sum():
        available = quotas - counts
        counts += np.minimum(
            rng.multinomial(remaining_slots, available / available.sum()), available
        )
    return counts
