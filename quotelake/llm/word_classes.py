"""Brown word classes via distributed exchange clustering.

Clustering operates on units with integer ids: single words or buckets of rare words. Following
Uszkoreit and Brants (2008), the classes of a unit's neighbours are held fixed during a sweep, so
Spark aggregates the bigram counts once per sweep into a table whose size depends only on the number
of units and classes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.llm.batches import Arrays, Batches, iter_groups, map_batches
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet

# Row `2 * u` lists the units that follow unit `u`, and row `2 * u + 1` those that precede it.
BIGRAM_SCHEMA = {"row": "int", "units": "array<int>", "counts": "array<bigint>"}

# Id of the separator unit between texts. It is always the only member of the class with this id.
BOUNDARY_ID = 0


class Clustering(NamedTuple):
    """The class assignment of each unit and the class-to-class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    def log_likelihood(self) -> float:
        """Return the class-dependent part of the corpus log-likelihood."""
        return (
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


def count_unit_bigrams(unit_ids: np.ndarray, num_units: int) -> Iterator[Arrays]:
    """Count the bigrams in a unit sequence, yielding at most two `BIGRAM_SCHEMA` rows per unit."""
    key_type = np.min_scalar_type(num_units * num_units)
    for direction, (source, target) in enumerate(
        [(unit_ids[:-1], unit_ids[1:]), (unit_ids[1:], unit_ids[:-1])]
    ):
        keys = source.astype(key_type) * num_units + target.astype(key_type)
        pairs, counts = np.unique(keys, return_counts=True)
        unique_sources, starts = np.unique(pairs // num_units, return_index=True)
        offsets = np.append(starts, len(pairs))
        yield {
            "row": 2 * unique_sources.astype(np.int32) + direction,
            "units": pa.ListArray.from_arrays(
                offsets, (pairs % num_units).astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }


def cluster_units(
    bigrams: DataFrame, num_units: int, num_classes: int, max_sweeps: int
) -> Clustering:
    """Cluster units from their `BIGRAM_SCHEMA` rows and return the best result across sweeps."""
    if num_classes < 2:
        raise ValueError("the boundary takes one class, so there must be at least two")
    assignments = np.append(
        BOUNDARY_ID, np.arange(num_units - 1) % (num_classes - 1) + 1
    )
    results = []
    with releasing_stashes():
        bigrams = checkpoint_to_parquet(_merge_partial_counts(bigrams, num_units))
        while True:
            profiles = _compute_class_profiles(bigrams, assignments, num_classes)
            results.append(
                Clustering(
                    assignments, _sum_by_class(profiles, assignments)[:, :num_classes]
                )
            )
            if len(results) > max_sweeps or np.all(
                assignments == (updated := run_exchange_sweep(profiles, assignments))
            ):
                return max(results, key=Clustering.log_likelihood)
            assignments = updated


def run_exchange_sweep(profiles: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    """Reassign each unit in turn to the class with the largest likelihood gain.

    A unit's profile holds its successor counts by class, followed by its predecessor counts.
    """
    assignments, class_counts = assignments.copy(), _sum_by_class(profiles, assignments)
    class_totals = class_counts.sum(axis=1)
    log_terms = _x_log_x(class_counts)
    unit_totals = profiles.sum(axis=1)

    def update_counts(unit: int, sign: int) -> None:
        class_id = assignments[unit]
        class_counts[class_id] += sign * profiles[unit]
        class_totals[class_id] += sign * unit_totals[unit]
        log_terms[class_id] = _x_log_x(class_counts[class_id])

    for unit in np.flatnonzero(unit_totals[1:]) + 1:
        update_counts(unit, -1)
        nonzero = np.flatnonzero(profiles[unit])
        gains = (
            _x_log_x(class_counts[:, nonzero] + profiles[unit, nonzero])
            - log_terms[:, nonzero]
        ).sum(axis=1)
        gains -= _x_log_x(class_totals + unit_totals[unit]) - _x_log_x(class_totals)
        assignments[unit] = gains[1:].argmax() + 1
        update_counts(unit, +1)
    return assignments


def _merge_partial_counts(bigrams: DataFrame, num_units: int) -> DataFrame:
    """Merge the partial counts for each row, keeping only one dense row in memory at a time."""

    def merge_partition(batches: Batches) -> Iterator[Arrays]:
        merged = {name: [] for name in BIGRAM_SCHEMA}
        for row, parts in iter_groups(batches, "row"):
            counts = sum(
                np.bincount(
                    part["units"].flatten(), part["counts"].flatten(), num_units
                )
                for part in parts
            )
            nonzero = np.flatnonzero(counts).astype(np.int32)
            for name, value in zip(
                BIGRAM_SCHEMA, (row, nonzero, counts[nonzero].astype(np.int64))
            ):
                merged[name].append(value)
            if len(merged["row"]) * num_units >= 1 << 21:
                yield merged
                merged = {name: [] for name in BIGRAM_SCHEMA}
        yield merged

    return map_batches(
        bigrams.repartition("row").sortWithinPartitions("row"),
        merge_partition,
        BIGRAM_SCHEMA,
    )


def _compute_class_profiles(
    bigrams: DataFrame, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_by_class(batches: Batches) -> Iterator[Arrays]:
        for batch in batches:
            yield {
                "row": batch["row"],
                "profile": [
                    np.bincount(assignments[units.values], counts.values, num_classes)
                    for units, counts in zip(batch["units"], batch["counts"])
                ],
            }

    profile_table = map_batches(
        bigrams, count_by_class, {"row": "int", "profile": "array<double>"}
    ).toArrow()
    profiles = np.zeros((2 * len(assignments), num_classes))
    values = profile_table["profile"].combine_chunks().flatten().to_numpy()
    profiles[profile_table["row"].to_numpy()] = values.reshape(-1, num_classes)
    return profiles.reshape(len(assignments), 2 * num_classes)


def _sum_by_class(profiles: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    class_counts = np.zeros((profiles.shape[1] // 2, profiles.shape[1]))
    np.add.at(class_counts, assignments, profiles)
    return class_counts


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
