"""Track a moving anchor per series: each value that breaches the threshold band is the next anchor.

Each step depends on the previous one, so a series cannot be partitioned naively. Within a slice,
however, the first breakout from *any* anchor must be a new high or low of that slice. Each slice of
a long series therefore computes its final anchor for each of these few candidates independently. A
cheap sequential scan of the candidates then resolves each slice's starting anchor. Only earlier
values can be anchors, so a series that drifts within the band has many new highs but no candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.joins import null_safe_join
from quotelake.operators.slices import SLICE_COLUMN, slice_skewed_keys
from quotelake.session import register_module_by_value
from quotelake.sources.scratch import checkpoint_to_parquet

register_module_by_value(__name__)

# Approximate maximum number of values from one series that a task holds at a time.
ROWS_PER_SLICE = 100_000

# Maximum number of long-series keys to broadcast. Above this, a shuffle join is used.
MAX_BROADCAST_KEYS = 10_000


@dataclass(frozen=True)
class ThresholdBand:
    """Breakout thresholds: a value-to-anchor ratio <= `lower` or >= `upper` is a breakout."""

    lower: float
    upper: float

    def is_left_by(
        self, value: float | np.ndarray, anchor: float | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether `value` breaches the band around `anchor`. Accepts scalars or arrays."""
        ratio = value / anchor
        return (ratio <= self.lower) | (ratio >= self.upper)


def find_anchor_points(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    band: ThresholdBand,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return the rows that become anchors, with their `previous_anchor` (null for the first).

    Values must be positive and `time_col` unique within a key. `df` is read up to three times.
    """

    @F.pandas_udf("array<int>")
    def anchor_positions_udf(values: pd.Series, start_anchors: pd.Series) -> pd.Series:
        return pd.Series(
            [
                find_anchor_positions(*segment, band)
                for segment in zip(values, start_anchors)
            ]
        )

    points = F.col("points")
    segments_df = _build_series_segments(
        df, key, time_col, value_col, band, rows_per_slice
    )
    positions_df = segments_df.withColumn(
        "positions", anchor_positions_udf(points[value_col], "start")
    )
    anchors = F.transform(
        "positions",
        lambda position, index: points[position].withField(
            "previous_anchor",
            F.coalesce(
                points[F.get("positions", index - 1)][value_col], F.col("start")
            ),
        ),
    )
    return positions_df.select(key, F.inline(anchors))


def find_anchor_positions(
    values: np.ndarray, anchor: float, band: ThresholdBand
) -> list[int]:
    """Return the indices where the anchor changes. If `anchor` is NaN, the first value sets it."""
    positions = []
    for position, value in enumerate(values.tolist()):
        if math.isnan(anchor) or band.is_left_by(value, anchor):
            positions.append(position)
            anchor = value
    return positions


def compute_final_anchors(values: np.ndarray, band: ThresholdBand) -> np.ndarray:
    """Return, for each value, the final anchor of the series if that value became an anchor."""
    size = len(values)
    positions = np.arange(size)
    # Sparse table of the max and min over the 1, 2, 4, ... values starting at each position.
    sparse_table = [(1, values, values)]
    while (width := sparse_table[-1][0]) < size:
        _, highs, lows = sparse_table[-1]
        shifted = np.minimum(positions + width, size - 1)
        sparse_table.append(
            (
                2 * width,
                np.maximum(highs, highs[shifted]),
                np.minimum(lows, lows[shifted]),
            )
        )

    next_breakouts = positions + 1
    for width, highs, lows in reversed(sparse_table):
        indices = np.minimum(next_breakouts, size - 1)
        is_in_band = ~band.is_left_by(highs[indices], values) & ~band.is_left_by(
            lows[indices], values
        )
        next_breakouts += width * is_in_band

    final_positions = np.where(next_breakouts < size, next_breakouts, positions)
    for _ in sparse_table:
        final_positions = final_positions[final_positions]
    return values[final_positions]


def find_breakout_candidates(
    values: np.ndarray, min_anchor: float, max_anchor: float, band: ThresholdBand
) -> tuple[np.ndarray, np.ndarray]:
    """Return the possible first breakouts from any anchor between `min_anchor` and `max_anchor`.

    The first value is always included. Also returns the final anchor each candidate leads to.
    """
    highs = np.maximum.accumulate(values)
    lows = np.minimum.accumulate(values)
    is_new_extreme = (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])
    can_break_out = band.is_left_by(values[1:], min_anchor) | band.is_left_by(
        values[1:], max_anchor
    )
    # Once the running range clearly exceeds the band width, every anchor has had a breakout.
    may_fit_band = highs[:-1] / lows[:-1] < 1.001 * band.upper / band.lower
    is_candidate = np.concatenate(
        [[True], is_new_extreme & can_break_out & may_fit_band]
    )
    return values[is_candidate], compute_final_anchors(values, band)[is_candidate]


def _build_series_segments(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    band: ThresholdBand,
    rows_per_slice: int,
) -> DataFrame:
    """Return the sorted `points` and `start` anchor of each short series or slice of a long one."""
    sorted_points = F.sort_array(F.collect_list(F.struct(time_col, value_col))).alias(
        "points"
    )

    def build_unsliced_segments(series_df: DataFrame) -> DataFrame:
        return series_df.groupBy(key).agg(
            sorted_points, F.lit(None).cast("double").alias("start")
        )

    long_keys_df = checkpoint_to_parquet(
        df.groupBy(key).count().where(F.col("count") > rows_per_slice).select(key)
    )
    num_long_keys = long_keys_df.count()
    if not num_long_keys:
        return build_unsliced_segments(df)
    if num_long_keys <= MAX_BROADCAST_KEYS:
        long_keys_df = F.broadcast(long_keys_df)

    short_df, long_df = (
        null_safe_join(df, long_keys_df, [key], how)
        for how in ("left_anti", "left_semi")
    )
    sliced_df = slice_skewed_keys(
        checkpoint_to_parquet(long_df), [key], time_col
    ).withColumnRenamed(SLICE_COLUMN, "stretch")
    row_index = (
        F.row_number().over(Window.partitionBy(key, "stretch").orderBy(time_col)) - 1
    )
    slice_id = F.shiftleft(F.col("stretch").cast("bigint"), 32) + F.floor(
        row_index / rows_per_slice
    )
    numbered_df = sliced_df.withColumn(SLICE_COLUMN, slice_id)
    segments_df = (
        numbered_df.groupBy(key, "stretch", SLICE_COLUMN)
        .agg(sorted_points)
        .drop("stretch")
    )
    start_anchors_df = _compute_starting_anchors(
        segments_df.withColumn("values", F.col("points")[value_col]), key, band
    )
    return build_unsliced_segments(short_df).unionByName(
        segments_df.join(start_anchors_df, [key, SLICE_COLUMN], "left").drop(
            SLICE_COLUMN
        )
    )


def _compute_starting_anchors(
    segments_df: DataFrame, key: str, band: ThresholdBand
) -> DataFrame:
    """Return the anchor in effect at the start of each slice."""

    @F.pandas_udf("values array<double>, finals array<double>")
    def breakout_candidates_udf(
        segments: pd.Series, lows: pd.Series, highs: pd.Series
    ) -> pd.DataFrame:
        candidates = [
            find_breakout_candidates(*segment, band)
            for segment in zip(segments, lows, highs)
        ]
        return pd.DataFrame(candidates, columns=["values", "finals"])

    def propagate_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = anchor = None
        for batch in batches:
            start_anchors = []
            for row_key, slice_id, values, final_anchors in batch.itertuples(
                index=False
            ):
                if row_key != current_key:
                    current_key, anchor = row_key, None
                start_anchors.append((current_key, slice_id, anchor))
                next_anchors = (
                    final_anchors
                    if anchor is None
                    else final_anchors[band.is_left_by(values, anchor)]
                )
                anchor = next(iter(next_anchors), anchor)
            yield pd.DataFrame(start_anchors, columns=[key, SLICE_COLUMN, "start"])

    preceding_window = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    low = F.min(F.array_min("values"))
    high = F.max(F.array_max("values"))
    anchor_bounds = low.over(preceding_window).alias("low"), high.over(
        preceding_window
    ).alias("high")
    # A regular join would push a null filter below the slices' shuffle and prevent exchange reuse.
    return (
        null_safe_join(
            segments_df,
            segments_df.select(key, SLICE_COLUMN, *anchor_bounds),
            [key, SLICE_COLUMN],
        )
        .select(
            key,
            SLICE_COLUMN,
            breakout_candidates_udf("values", "low", "high").alias("candidates"),
        )
        .select(key, SLICE_COLUMN, "candidates.*")
        .repartition(key)
        .sortWithinPartitions(key, SLICE_COLUMN)
        .mapInPandas(
            propagate_anchors,
            segments_df.select(key, SLICE_COLUMN).schema.add("start", "double"),
        )
    )
