"""Helpers for null-safe joins and semi-join prefiltering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.folders import materialize

# This many 8-byte keys produce a broadcast table of about 50 MB.
_MAX_BROADCAST_KEYS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti equi-join, keeping one copy of each join key."""
    right_keys = {key: f"other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prefilter_join_candidates(
    left: DataFrame,
    right: DataFrame,
    *keys: str | Column,
    limit: int = _MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop ``left`` rows whose key hash has no match in ``right``, to reduce a later shuffle.

    This is only an optimization ahead of an exact join. It may keep false positives, and it keeps
    every row if ``right`` has too many distinct keys to broadcast.
    """
    key_hashes = materialize(right.select(F.xxhash64(*keys).alias("wanted")).distinct())
    if key_hashes.count() > limit:
        return left
    return left.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("wanted"), "left_semi"
    )
