"""Deterministic, hash-based random values.

Each value is a hash of the row's key. It does not depend on partitioning or row order, so a
retried task produces the same values. ``salt`` keeps different uses of the same seed independent
of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_sort_key(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer per key; sorting by it permutes the keys uniformly."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) per key."""
    return F.shiftrightunsigned(random_sort_key(salt, seed, *keys), 11) / float(2**53)
