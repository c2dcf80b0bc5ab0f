"""Repeatable record sampling for audits.

Inclusion is decided per record from a hash of its key and a seed, so the
sample does not depend on partitioning, file order or task retries, and a
rerun on the same input draws the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uniform_from_key(key: str, seed: int) -> F.Column:
    """A value in [0, 1) derived from the 53 high bits of xxhash64(key, seed)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11)
    return bits.cast("double") / F.lit(float(2**53))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Each row independently with probability ``fraction``, decided by its key."""
    return df.where(uniform_from_key(key, seed) < F.lit(fraction))
