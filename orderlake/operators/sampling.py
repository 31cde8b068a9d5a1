"""Repeatable sampling decided by a row's key and a seed alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_from_key(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) computed from the key and the seed only (64-bit xxHash)."""
    k = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(F.lit(int(seed)).cast("long"), k)
    return (bits.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its key and ``seed``.

    The same seed keeps the same rows on any cluster and in any input order,
    and every stratum of the data is sampled at the same rate.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie between 0 and 1")
    return df.where(uniform_from_key(key, seed) < F.lit(float(fraction)))
