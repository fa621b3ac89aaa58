"""Deterministic pseudorandom values derived from a row's key and a seed.

Spark's ``rand(seed)`` depends on partitioning and row order. Hashing the key instead gives the
same value across repartitions, file rewrites and task retries, and for every duplicate of a row.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64

from labloom.functions.columns import quoted

RANDOM_KEY_BITS = 62


def random_sort_key(keys: Sequence[str], seed: int) -> Column:
    """Return a uniform integer in ``[0, 2 ** RANDOM_KEY_BITS)`` for sorting rows randomly."""
    hashed = xxhash64(lit(seed).cast("long"), *map(quoted, keys))
    return shiftrightunsigned(hashed, 64 - RANDOM_KEY_BITS)


def uniform(keys: Sequence[str], seed: int) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftright(random_sort_key(keys, seed), RANDOM_KEY_BITS - 53) / float(2**53)
