"""Top-k per group and overall, with a deterministic tie-break.

``top_per_group`` numbers rows with ``row_number`` and filters on it, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle, so each
group sends at most ``n`` rows per partition. Callers apply it to aggregated
rows (one per label), never to raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """Rows ranked 1..n within each group of ``keys`` by ``order``."""
    name = rank_col or "_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def top_overall(df: DataFrame, order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows by ``order`` (a single top-k, no full sort)."""
    return df.orderBy(*order).limit(n)
