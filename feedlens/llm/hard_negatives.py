"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are summarised by segments: each segment's mean, and the length of its
deviations from that mean. An inner product over a segment is the product of both
means, times the segment's length, plus or minus at most the product of both
deviations. Sums of these bound a score from both sides. A row goes on to shorter
segments, and in the end to its exact score, only while its bounds leave it a place
among the best.

Anchors meet all rows in blocks: batches of anchors and blocks of rows are of fixed
size, each two of them make one task, and only the best few rows of each are kept.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

# Rows to a block and anchors to a batch.
_BLOCK, _BATCH = 25_000, 25_000
_SEGMENTS = (16, 4)  # lengths, coarse to fine
_ALL = 2**62


def summary(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled means and deviations of each row's segments; their products add up to a score's middle and reach."""
    parts = values.reshape(len(values), -1, length)
    means = parts.mean(axis=2)
    return means * np.sqrt(length), np.sqrt(np.square(parts - means[:, :, None]).sum(axis=2))


class Block:
    """Rows that queries are answered from."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.labels, self.values = ids, labels, values
        rough = values.astype(np.float64)
        self.levels = [summary(rough, length) for length in _SEGMENTS]
        self.lengths = np.sqrt(np.square(rough).sum(axis=1))
        # Below 2^53 floating-point sums of integers are exact, and several times faster.
        self.exact = rough if self.lengths.max(initial=0) < 2**26 else values

    def best(self, query: np.ndarray, rows: np.ndarray, ranges: list[tuple[int, int]], k: int
             ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range, positions and scores of the ``k`` rows with the highest scores in it, ties by id."""
        rough = query.astype(np.float64)[None]
        length = float(np.sqrt(np.square(rough).sum()))
        for (means, reach), segment in zip(self.levels, _SEGMENTS, strict=True):
            own_means, own_reach = summary(rough, segment)
            every = len(rows) == len(self.ids)
            middle = (means if every else means[rows]) @ own_means[0]
            # The second term covers the rounding of all these sums.
            spread = (reach if every else reach[rows]) @ own_reach[0] + 1e-9 * length * self.lengths[rows]
            low, high = middle - spread, middle + spread
            rows = rows[reduce(np.logical_or, (self._open(low, high, *r, k) for r in ranges))]
        exact = self.exact if length < 2**26 else self.values
        scores = (exact[rows] @ query.astype(exact.dtype)).astype(np.int64)
        out = []
        for least, most in ranges:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
            inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))][:k]
            out.append((rows[inside], scores[inside]))
        return out

    @staticmethod
    def _open(low: np.ndarray, high: np.ndarray, least: int, most: int, k: int) -> np.ndarray:
        """Rows that bounds don't exclude from the best ``k`` between ``least`` and ``most``."""
        sure = low[(low >= least) & (high <= most)]
        floor = np.partition(sure, -k)[-k] if len(sure) >= k else least
        return (high >= max(floor, least)) & (low <= most)


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows of equal width, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    lengths = column.str.len().to_numpy(np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, at] = np.concatenate(column.to_list()) if len(column) else 0
    return out


def _search(rows: DataFrame, queries: DataFrame, same_label: bool, k: int, width: int, n_rows: int, n_queries: int
            ) -> DataFrame:
    """(anchor_id, slot, rank, vec_id, score): the best ``k`` rows in each of a query's ranges.

    queries: vec_id, label, units, and arrays least and most of equally many scores.
    """
    blocks, batches = (max(1, -(-n // size)) for n, size in ((n_rows, _BLOCK), (n_queries, _BATCH)))

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("vec_id", "label"), F.lit(n)).cast("int")

    def search(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = []
        if len(vectors) and len(anchors):
            block = Block(vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), _matrix(vectors["units"], width))
            units = _matrix(anchors["units"], width)
            for label, some in anchors.groupby("label").indices.items():
                rows = np.flatnonzero((block.labels == label) == same_label)
                for i in some:
                    anchor = anchors["vec_id"].iloc[i]
                    mine = rows[block.ids[rows] != anchor]
                    ranges = list(zip(anchors["least"].iloc[i].tolist(), anchors["most"].iloc[i].tolist(), strict=True))
                    for slot, (at, scores) in enumerate(block.best(units[i], mine, ranges, k)):
                        found.append((np.full(len(at), anchor), np.full(len(at), slot), block.ids[at], scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 4
        return pd.DataFrame(dict(zip(("anchor_id", "slot", "vec_id", "score"), columns, strict=True)))

    left = rows.withColumns({"block": dealt(blocks), "batch": everywhere(batches)})
    right = queries.withColumn("batch", dealt(batches)).withColumn("block", everywhere(blocks))
    found = (left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch"))
             .applyInPandas(search, "anchor_id long, slot int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    vectors, anchors: columns vec_id, embedding (array of numbers) and label; others
    are ignored. Anchors are looked up among all ``vectors``.
    scale: components count as the whole part (downwards) of this many times their value,
    so that scores, inner products of integers, are exact.
    positives: an anchor's so many best rows of its own label, other than itself.
    negatives: for each positive, the so many best rows of other labels that score between
    ``percent`` of the positive's score, both ends included. Ties go to the smaller vec_id.

    Rows without a vec_id, label or vector, or with a component that is NULL, NaN or
    infinite, take no part. Shorter vectors count as ending in zeros. A repeated row
    takes a place of its own; a repeated anchor counts once. Scores must fit a long.
    """

    def usable(df: DataFrame) -> DataFrame:
        units = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
                .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), units.alias("units")))

    rows, queries = stored(usable(vectors), "scaled-vectors"), usable(anchors).dropDuplicates(["vec_id"])
    n_rows, longest = rows.agg(F.count("*"), F.max(F.size("units"))).first()
    queries = stored(queries, "anchors")
    width = max(1, -(-(longest or 1) // _SEGMENTS[0])) * _SEGMENTS[0]
    n_queries = queries.count()

    everything = {"least": F.array(F.lit(-_ALL)), "most": F.array(F.lit(_ALL))}
    best = stored(_search(rows, queries.withColumns(everything), True, positives, width, n_rows, n_queries)
                  .select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("positive_score")), "positives")
    # Whole numbers with the same scores between them as the percentages: one rounded up, one down.
    hundredth = [lambda s: s + F.pmod(-s, F.lit(100)), lambda s: s - F.pmod(s, F.lit(100))]
    least, most = (F.transform("found", lambda p: (whole(p["positive_score"] * share) / 100).cast("long"))
                   for whole, share in zip(hundredth, percent, strict=True))
    ranges = (best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
              .select(F.col("anchor_id").alias("vec_id"), least.alias("least"), most.alias("most")))
    worst = _search(rows, queries.join(ranges, "vec_id"), False, negatives, width, n_rows, n_queries)
    return worst.join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
