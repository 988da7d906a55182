"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with a table from segment value to
codes. A search looks up all values within a growing radius of the query's
segments and verifies what it finds. After radius r in every segment, no code
within a distance of 4 r + 3 can have been missed, so the search ends as soon as
the k-th verified distance is covered.

Codes are dealt into blocks that each have tables of their own, queries into
batches; every batch searches every block, and the k best of all blocks remain.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, BITS = 4, 16


@functools.cache
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)], np.int64)


class SegmentTables:
    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes.astype(np.int64).view(np.uint64)
        parts = [self._part(self.codes, s) for s in range(SEGMENTS)]
        self.orders = [np.argsort(p, kind="stable") for p in parts]
        self.starts = [np.searchsorted(p[o], np.arange(2**BITS + 1)) for p, o in zip(parts, self.orders, strict=True)]

    @staticmethod
    def _part(codes: np.ndarray, segment: int) -> np.ndarray:
        return ((codes >> np.uint64(BITS * segment)) & np.uint64(2**BITS - 1)).astype(np.int64)

    def nearest(self, code: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of every code not farther than the k-th nearest."""
        query = np.array([code], np.int64).view(np.uint64)
        seen = np.zeros(len(self.codes), bool)
        distances = np.full(len(self.codes), 65, np.int64)
        for radius in range(BITS + 1):
            for s in range(SEGMENTS):
                values = self._part(query, s) ^ _flips(radius)
                begins, sizes = self.starts[s][values], self.starts[s][values + 1] - self.starts[s][values]
                hit = sizes > 0
                begins, sizes = begins[hit], sizes[hit]
                at = np.repeat(begins - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum()) \
                    if len(sizes) else begins
                found = self.orders[s][at]
                found = found[~seen[found]]
                seen[found] = True
                distances[found] = np.bitwise_count(self.codes[found] ^ query)
            covered = SEGMENTS * (radius + 1) - 1
            if np.count_nonzero(distances <= covered) >= k:
                break
        limit = np.partition(distances, k - 1)[k - 1] if len(distances) > k else 64
        near = np.flatnonzero(distances <= limit)
        return near, distances[near]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, block: int = 200_000,
                  batch: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, distance): each query's k codes with the smallest Hamming distance.

    codes, queries: columns vec_id (unique) and code (long); others are ignored.
    Ranks count from 1, ties go to the smaller vec_id. A query doesn't find its
    own vec_id. NULL codes take no part; with fewer than k others all are returned.
    block, batch: about how many codes and queries one task holds.
    """
    codes = codes.where("vec_id IS NOT NULL AND code IS NOT NULL").select("vec_id", "code")
    queries = queries.where("vec_id IS NOT NULL AND code IS NOT NULL").select("vec_id", "code")
    blocks, batches = 1 + codes.count() // block, 1 + queries.count() // batch
    # Of equal codes, only the first k + 1 can be among anyone's nearest.
    few = (codes.withColumn("nth", F.row_number().over(Window.partitionBy("code").orderBy("vec_id")))
           .where(F.col("nth") <= k + 1).drop("nth"))

    def spread(own, n_own: int, other: str, n_other: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own), F.explode(
            F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)

    def search(codes_: pd.DataFrame, queries_: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(codes_) and len(queries_):
            codes_ = codes_.sort_values("vec_id")
            ids, tables = codes_["vec_id"].to_numpy(), SegmentTables(codes_["code"].to_numpy())
            for query, code in zip(queries_["vec_id"], queries_["code"], strict=True):
                near, distance = tables.nearest(code, min(k + 1, len(ids)))
                other = ids[near] != query
                near, distance = near[other], distance[other]
                best = np.lexsort((ids[near], distance))[:k]
                out += [(query, i, d) for i, d in zip(ids[near][best].tolist(), distance[best].tolist(), strict=True)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "distance"])

    found = (few.select("vec_id", "code", *spread("block", blocks, "batch", batches)).groupBy("block", "batch")
             .cogroup(queries.select("vec_id", "code", *spread("batch", batches, "block", blocks))
                      .groupBy("block", "batch"))
             .applyInPandas(search, "query_id long, vec_id long, distance int"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code): one bit for each of the first 64 components, set where it is positive.

    Shorter vectors leave the upper bits unset; NULL components count as not
    positive, and a NULL vector has a NULL code.
    """
    bits = F.transform(F.slice("embedding", 1, 64), lambda x, i: F.when(x > 0, F.call_function(
        "shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return vectors.select("vec_id", F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)).alias("code"))
