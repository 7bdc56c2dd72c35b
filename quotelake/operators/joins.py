"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, treating null keys as equal.

    No broadcast is forced. Spark broadcasts `lookup_df` if its measured size is small, and
    otherwise splits the skewed partitions of `df` across tasks. This skew-join optimization needs
    a dedicated shuffle on each side. With `=`, a side that was just grouped by `keys` would reuse
    that shuffle and a hot key would stay in one task. The null-safe `<=>` prevents that reuse.
    """
    key_aliases = {key: f"_joined_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
