"""Repeatable samples decided by seeded hashes, not by row order.

A row's fate depends only on the seed and its own content (or key), so the
same seed keeps the same rows on any run and any partitioning, and no
shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import record_digest, uniform_hash


def keep_key(key: str, fraction: float, seed: int):
    """Predicate: the key is in the sample (independently, with probability fraction)."""
    return uniform_hash(seed, F.col(key).cast("long")) < F.lit(fraction)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key is sampled; applied to several tables it keeps related rows together."""
    return df.where(F.col(key).isNotNull() & keep_key(key, fraction, seed))


def bernoulli_by_content(df: DataFrame, columns: list[str], fraction: float,
                         seed: int) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a hash of ``columns``.

    The columns must identify a row (e.g. a whole distinct record), so rows
    are decided independently of each other and of the partitioning.
    """
    u = uniform_hash(seed, record_digest(*columns))
    return df.where(u < F.lit(fraction))
