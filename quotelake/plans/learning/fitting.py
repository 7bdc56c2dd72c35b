"""Shared helpers for reproducible model training and scoring."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.sources.scratch import cached

# Small tasks keep modest datasets parallel. Task size grows once the target count is reached.
MIN_EXAMPLES_PER_TASK = 5_000
MAX_EXAMPLES_PER_TASK = 500_000
TARGET_TASK_COUNT = 32

# Floating-point sums vary slightly between runs. Rounding keeps the fits reproducible.
ROUNDING_DIGITS = 9
WEIGHT_ROUNDING_DIGITS = 6


@contextmanager
def training_set(
    examples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    *others: Column | str,
) -> Iterator[DataFrame]:
    """Yield cached, deterministically partitioned examples with a `features` vector.

    MLlib's sampling and aggregation depend on partitioning. Fixing the partitions and their row
    order makes a fit independent of file sizes and cluster size.
    """
    row_count = examples.count()
    target_partitions = min(row_count // MIN_EXAMPLES_PER_TASK, TARGET_TASK_COUNT)
    num_partitions = max(
        1, target_partitions, math.ceil(row_count / MAX_EXAMPLES_PER_TASK)
    )
    partitioned = examples.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    with cached(
        partitioned.select(*keys, feature_vector(features), *others)
    ) as training_data:
        yield training_data


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns into an MLlib feature vector."""
    return array_to_vector(F.array(*(stable(F.col(name)) for name in features))).alias(
        "features"
    )


def stable(value: Column) -> Column:
    """Round a value to remove floating-point noise caused by summation order."""
    return F.round(value.cast("double"), ROUNDING_DIGITS)


def linear_score(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, rounding it for reproducibility."""
    bias, *coefficients = (
        round(float(weight), WEIGHT_ROUNDING_DIGITS) for weight in (intercept, *weights)
    )
    terms = (
        coef * stable(F.col(name))
        for name, coef in zip(features, coefficients, strict=True)
    )
    return sum(terms, F.lit(bias))
