"""Predicates and normalization helpers for scalar values."""

import math
from collections.abc import Callable
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(column) < math.inf


def is_positive(column: str) -> Column:
    """Check that a number is finite and positive. Supports Parquet predicate pushdown."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def normalize_label(column: str) -> Column:
    """Trim spaces and lowercase only ASCII letters, so comparisons are locale-independent."""
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often it is used."""
    return F.transform(F.array(expr), func)[0]
