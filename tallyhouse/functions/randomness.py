"""Deterministic pseudo-random numbers derived by hashing a row's key columns.

Unlike ``rand``, the values are stable across task retries and changes in input
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Seed = int | str

DEFAULT_SEED = 42


def uniform(seed: Seed, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) from the top 53 bits of a hash of the seed and key columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *key_cols), 11) / float(
        1 << 53
    )


def random_in_range(low: float, high: float, uniform_value: Column) -> Column:
    """Map a uniform value in [0, 1) to an integer from ``floor(low)`` to ``ceil(high)`` inclusive."""
    return F.floor(uniform_value * (high - low + 1) + low)
