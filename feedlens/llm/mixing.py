"""Mixing sources to target weights.

Every source's words are dealt into shards, each shard into blocks of equally
many words. Sainte-Laguë apportionment gives the blocks of the mix to sources
by their targets, then to shards by their sizes: each block goes to the highest
quotient of votes over 1, 3, 5, ... A shard whose quota exceeds its blocks is
taken whole as often as it fits, and the rest is a seeded run of blocks in the
shard's random document order.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import on_unique_ids, word_count

WEIGHTS = (5.0, 2.0, 1.0)


def sainte_lague(votes: list[float], seats: int, most: list[int] | None = None) -> list[int]:
    """Integer seats by highest quotients votes / (2 n + 1), no party above its ``most``.

    Ties go to the party listed first. A divisor that gives slightly too few
    seats is found by halving; the missing ones are dealt one by one.
    """
    most = most or [seats] * len(votes)
    seats = min(seats, sum(m for v, m in zip(votes, most, strict=True) if v > 0))
    if seats <= 0:
        return [0] * len(votes)

    def dealt(divisor: float) -> list[int]:
        return [min(m, math.floor(v / divisor + 0.5)) if v > 0 else 0
                for v, m in zip(votes, most, strict=True)]

    low, high = 0.0, 4 * max(votes)
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if sum(dealt(middle)) >= seats:
            low = middle
        else:
            high = middle
    got = dealt(high)
    queue = [(-v / (2 * n + 1), i) for i, (v, n, m) in enumerate(zip(votes, got, most, strict=True))
             if v > 0 and n < m]
    heapq.heapify(queue)
    for _ in range(seats - sum(got)):
        _, i = heapq.heappop(queue)
        got[i] += 1
        if got[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * got[i] + 1), i))
    return got


def capped_targets(sizes: list[int], weights: list[float], repeats: int) -> list[float]:
    """Words for each source: shares of all words by weight, none above ``repeats`` times its size.

    What a full source cannot take is shared among the others by weight, until
    none is above its limit.
    """
    targets = [0.0] * len(sizes)
    free = [i for i, s in enumerate(sizes) if s > 0]
    left = float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / total > repeats * sizes[i]]
        if not full:
            for i in free:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
            left -= targets[i]
        free = [i for i in free if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = 3,
                block_words: int = 16, seed: int = 0) -> DataFrame:
    """How many words of each document go into a mix as large as ``docs``.

    docs: columns doc_id, text and source; others are ignored. Rows that repeat a
    doc_id or have none are documents of their own.
    weights: given in turn to the sources by code point, the NULL source last.
    repeats: the most times a source, and so a document, is repeated.
    block_words: words to a block.

    Returns doc_id, size (words), source_size, target (its source's words in the
    mix) and taken (this document's words in the mix, repeats counted). Texts
    that are NULL or without words have size and taken 0. The result depends on
    the seed and the rows alone, not on their order. One row for each source and
    shard reaches the Spark driver; shards number an eighth of the square root
    of the documents.
    """
    return on_unique_ids(docs.select("doc_id", "text", "source"),
                         lambda rows: _mix(rows, weights, repeats, block_words, seed))


def _mix(docs: DataFrame, weights: tuple[float, ...], repeats: int, block_words: int, seed: int) -> DataFrame:
    spark = docs.sparkSession
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    n_shards = max(1, math.isqrt(docs.count()) // 8)
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sizes.withColumns({"order": order, "shard": F.pmod(F.xxhash64("order"), F.lit(n_shards))})
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words")).collect()
    by_source: dict[str | None, dict[int, int]] = {}
    for cell in cells:
        by_source.setdefault(cell["source"], {})[cell["shard"]] = cell["words"]
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    totals = [sum(by_source[s].values()) for s in names]
    given = [weights[i % len(weights)] for i in range(len(names))]
    targets = capped_targets(totals, given, repeats)

    def blocks(words: int) -> int:
        return -(-words // block_words)

    room = [repeats * sum(map(blocks, by_source[s].values())) for s in names]
    quotas = sainte_lague(targets, round(sum(targets) / block_words), room)
    plan = []
    for name, total, target, quota in zip(names, totals, targets, quotas, strict=True):
        shards = sorted(by_source[name].items())
        parts = sainte_lague([float(w) for _, w in shards], quota,
                             [repeats * blocks(w) for _, w in shards])
        plan += [(name, shard, words, total, target, part)
                 for (shard, words), part in zip(shards, parts, strict=True)]
    quota_table = spark.createDataFrame(
        plan, "source string, shard long, shard_words long, source_size long, target double, quota long")

    # The run of blocks starts at a seeded block and may wrap round the shard's end.
    n_blocks = F.greatest(F.ceil(F.col("shard_words") / block_words), F.lit(1)).cast("long")
    begin = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("n_blocks")) * block_words
    length = F.pmod("quota", "n_blocks") * block_words

    def shared(start, end):
        """Words of this document inside [start, end) of its shard."""
        return F.greatest(F.lit(0), F.least(F.col("upto"), end) - F.greatest(F.col("upto") - F.col("size"), start))

    upto = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "doc_id"))
    end = F.col("begin") + F.col("length")
    around = F.col("n_blocks") * block_words
    placed = dealt.withColumn("upto", upto)
    joined = placed.join(
        quota_table.withColumnsRenamed({"source": "its_source", "shard": "its_shard"}),
        F.col("source").eqNullSafe(F.col("its_source")) & (F.col("shard") == F.col("its_shard")))
    return (joined.withColumn("n_blocks", n_blocks)
            .withColumns({"begin": begin, "length": length})
            .select("doc_id", "size", "source_size", "target",
                    (F.floor(F.col("quota") / F.col("n_blocks")) * F.col("size")
                     + shared(F.col("begin"), end) + shared(F.lit(0), end - around))
                    .cast("long").alias("taken")))
