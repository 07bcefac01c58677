"""Deterministic pseudo-random values.

Each value is a hash of a seed and a row's keys. Unlike `rand()`, it does not depend on partitioning or row order,
so a retried task produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def random_key(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random 64-bit integer. Values in different namespaces are independent."""
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def uniform(key: Column) -> Column:
    """Map a random key to a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(key, 11) * 2.0**-53
