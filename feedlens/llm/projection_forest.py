"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again by the direction between two random
ones. A query walks all trees through one shared priority queue, always into the
branch whose splits it is least far beyond, until it has visited enough leaves;
those leaves' vectors are then compared exactly.

The trees are fitted on a bounded sample, every vector is put into their leaves,
and how many leaves to visit is set by searching the sample for known neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Forest:
    """Trees over unit vectors; an inner node has a direction, a threshold and two children."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int) -> None:
        self.random = np.random.default_rng(seed)
        self.directions: list[np.ndarray] = []
        self.thresholds: list[float] = []
        self.children: list[tuple[int, int]] = []  # inner nodes from 0 on, leaves as -1, -2, ...
        self.leaves = 0
        self.roots = [self._grow(sample, depth) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, depth: int) -> int:
        if depth > 0 and len(rows) >= 4:
            a, b = rows[self.random.choice(len(rows), 2, replace=False)]
            direction = (a - b) / max(np.linalg.norm(a - b), 1e-12)
            along = rows @ direction
            middle = float(np.median(along))
            if (along > middle).any():
                node = len(self.children)
                self.directions.append(direction)
                self.thresholds.append(middle)
                self.children.append((0, 0))
                self.children[node] = (self._grow(rows[along <= middle], depth - 1),
                                       self._grow(rows[along > middle], depth - 1))
                return node
        self.leaves += 1
        return -self.leaves

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        out = np.empty((len(rows), len(self.roots)), np.int64)
        for t, root in enumerate(self.roots):
            waiting = [(root, np.arange(len(rows)))]
            while waiting:
                node, which = waiting.pop()
                if node < 0 or not len(which):
                    out[which, t] = node
                    continue
                right = rows[which] @ self.directions[node] > self.thresholds[node]
                waiting += [(self.children[node][0], which[~right]), (self.children[node][1], which[right])]
        return out

    def visited(self, row: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in the order of the shared queue."""
        beyond = (np.array(self.directions) @ row - np.array(self.thresholds)).tolist() if self.children else []
        queue, out = [(0.0, root) for root in self.roots], []
        while queue and len(out) < most:
            far, node = heapq.heappop(queue)
            if node < 0:
                out.append(node)
                continue
            left, right = self.children[node]
            heapq.heappush(queue, (max(far, beyond[node]), left))
            heapq.heappush(queue, (max(far, -beyond[node]), right))
        return out

    def effort(self, sample: np.ndarray, k: int, recall: float, tests: int = 200) -> int:
        """Leaves to visit so that a share ``recall`` of the k nearest of some sample rows is found."""
        where, needed = self.leaves_of(sample), []
        for i in range(min(tests, len(sample))):
            near = np.argsort(-(sample @ sample[i]))[1:k + 1]
            order = {leaf: n for n, leaf in enumerate(self.visited(sample[i], self.leaves), 1)}
            needed += [min(order[leaf] for leaf in where[j]) for j in near]
        return int(np.ceil(np.quantile(needed, recall))) if needed else self.leaves


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 4, leaf_rows: int = 1000,
                    sample: int = 20_000, recall: float = 0.97, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k vectors with the largest cosine to each query.

    vectors, queries: columns vec_id (unique) and embedding (equally long arrays);
    others are ignored. Scores are exact, in double precision; ranks count from 1,
    ties go to the smaller vec_id, and a query doesn't find its own vec_id. Vectors
    that are NULL, zero or hold NULL or non-finite components take no part. With
    fewer than k others all are returned.

    sample: the most vectors that trees and effort are fitted on. leaf_rows: about
    how many vectors a leaf holds, as long as the sample has 8 for each leaf.
    recall: share of neighbours that the effort is set to find in the sample.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    rows = usable(vectors)
    # Of equal vectors, only the first k + 1 can be among anyone's nearest.
    distinct = (rows.withColumn("nth", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
                .where(F.col("nth") <= k + 1).groupBy("embedding")
                .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    total = rows.count()
    share = min(1.0, sample / max(1, total))
    picked = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2**32)) < F.lit(share * 2**32))
    points = picked.select("embedding").toPandas()["embedding"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(points):
        return vectors.sparkSession.createDataFrame([], schema)
    fitted = np.unique(_units(points), axis=0)
    np.random.default_rng(seed).shuffle(fitted)
    depth = max(0, int(np.log2(max(1, min(total / leaf_rows, len(fitted) / 8)))))
    forest = Forest(fitted, trees, depth, seed)
    # A sample is thinner than the whole, so its neighbours are farther off: this effort errs on the high side.
    effort = forest.effort(fitted, k, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = shared.value.leaves_of(_units(batch["embedding"]))
                yield pd.concat([batch.assign(leaf=column) for column in leaves.T])

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ways = [shared.value.visited(row, effort) for row in _units(batch["embedding"])]
                yield batch.assign(leaf=ways).explode("leaf")

    def compared(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        """The k best of a leaf for each query that visits it."""
        out: list[tuple[int, int, float]] = []
        if len(held) and len(asking):
            rows_, others = np.stack(held["embedding"].to_numpy()), np.stack(asking["embedding"].to_numpy())
            norms, ids = np.sqrt((rows_ * rows_).sum(axis=1)), held["ids"].to_numpy()
            firsts = np.array([i[0] for i in ids])
            for query, row in zip(asking["vec_id"], others, strict=True):
                scores = (rows_ * row).sum(axis=1) / (norms * np.sqrt((row * row).sum()))
                best = np.lexsort((firsts, -scores))[:k + 1]
                found = [(-scores[b], i) for b in best for i in ids[b] if i != query]
                out += [(query, i, -s) for s, i in sorted(found)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = (distinct.mapInPandas(placed, "embedding array<double>, ids array<long>, leaf long").groupBy("leaf")
             .cogroup(usable(queries).mapInPandas(routed, "vec_id long, embedding array<double>, leaf long")
                      .groupBy("leaf"))
             .applyInPandas(compared, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
