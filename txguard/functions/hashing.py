"""Seeded hash keys for repeatable random choices.

Spark's seeded ``rand`` depends on how rows fall into partitions. A hash of
(seed, purpose, row key) does not, so every sample, split and fold drawn with
these keys is the same whatever the partitioning, and independent steps use
different purposes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGN_BIT = -(2**63)


def seeded_hash(seed: int, purpose: str, *keys) -> Column:
    """A 64-bit hash of seed, purpose and key columns (signed long)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def hash_bucket(h: Column, bits: int) -> Column:
    """The top ``bits`` bits of a signed hash, in the hash's sort order.

    Flipping the sign bit maps signed order onto unsigned order, so bucket b
    holds exactly the hashes between two consecutive boundaries.
    """
    if bits <= 0:
        return F.lit(0).cast("long")
    return F.shiftrightunsigned(h.bitwiseXOR(F.lit(_SIGN_BIT)), 64 - bits)


def unit_interval(h: Column) -> Column:
    """A hash mapped to a double in [0, 1)."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))
