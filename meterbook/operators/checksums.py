"""Order-independent checksums for comparing tables without a sort or join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each hash is summed as three bit slices, so the sums cannot overflow below four trillion rows.
_SLICE_BITS = 21


def checksum(columns: Sequence[str]) -> dict[str, Column]:
    """Return named aggregates that match for groups with the same rows, including duplicates.

    The aggregates are order-independent and additive: summing two groups' checksums gives the
    checksum of their union. Spark's hash skips nulls, so each column's null flag is hashed too.
    """
    row_hash = F.xxhash64(
        *(expr for name in columns for expr in (F.col(name), F.isnull(name)))
    )
    mask = 2**_SLICE_BITS - 1
    slices = (
        F.shiftright(row_hash, i * _SLICE_BITS).bitwiseAND(mask) for i in range(3)
    )
    return {"row_count": F.count("*")} | {
        f"hash_sum_{i}": F.sum(s) for i, s in enumerate(slices)
    }
