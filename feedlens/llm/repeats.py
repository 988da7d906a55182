"""Removal of passages that occur earlier in a corpus, by suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts earlier:
in a document with a smaller id, or before in the same one.

Most text is unique, so the corpus is narrowed first. Every string of that
length holds an *anchor*: a place that the bytes around it alone select. Equal
strings have equal anchors, so only anchors whose seed bytes occur twice matter.
Where all the text that an anchor's strings can cover has occurred before, the
whole stretch is repeated. What is left are the edges of repeated passages.
There, a suffix array puts the texts from each anchor on in order; neighbours'
common prefixes then tell, for each place a string can start at, which anchors
it is shared by, and which of them comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.rolling import RunningHash, mix, packed, sliding, text_buffer, unpacked
from feedlens.llm.suffix_array import suffix_array
from feedlens.llm.tables import on_unique_ids, stored, text_or_empty

# Bytes looked at together; long texts take several turns.
_TURN = 1 << 18
SEED = 32  # bytes that select an anchor
_SYMBOL = 25  # bytes to a symbol of the suffix array's string


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int, seed: int
                 ) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of the texts in a buffer: (place, seed hash, hash of all text in reach, reach before, after).

    A place is an anchor if its seed hash is the smallest in some string of
    ``length`` bytes inside one text. In reach is what such strings can cover.
    """
    width, before = length - seed + 1, length - seed
    for begin in range(0, len(data), _TURN):
        low, high = max(0, begin - 2 * length), min(len(data), begin + _TURN + 2 * length)
        if high - low < length:
            continue
        running = RunningHash(data[low:high])
        seeds = running.every(seed) | np.uint64(1)
        first, last = np.searchsorted(offsets, [low, high - 1], "right") - 1
        bounds = np.clip(offsets[first:last + 2], low, high) - low
        ends = np.repeat(bounds[1:], np.diff(bounds))
        lowest = sliding(seeds, width, np.minimum)
        inside = ends[:len(lowest)] - np.arange(len(lowest)) >= length
        lowest = np.where(inside, lowest, np.uint64(0))
        edge = np.zeros(width - 1, np.uint64)
        chosen = sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == seeds
        at = np.flatnonzero(chosen)
        at = at[(at + low >= begin) & (at + low < begin + _TURN)]
        if not len(at):
            continue
        starts = np.repeat(bounds[:-1], np.diff(bounds))
        left, right = np.minimum(at - starts[at], before), np.minimum(ends[at] - at, length)
        reach = running.of(at - left, at + right) ^ mix((left * 1000 + right).astype(np.uint64))
        yield at + low, seeds[at], reach, left, right


def shared_starts(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray,
                  length: int, seed: int) -> np.ndarray:
    """Which strings around anchors start earlier too: a boolean for each anchor and distance before it.

    left, right: the bytes before each anchor, nearest first, and from it on,
    padded to length - seed and length; n_left, n_right: how many are text.
    Anchors come in corpus order.
    """
    n, reach = len(left), length - seed
    width = -(-length // _SYMBOL) * _SYMBOL
    padded = np.zeros((n, width), np.uint8)
    padded[:, :length] = right
    names = np.unique(padded.reshape(-1, _SYMBOL).view(f"V{_SYMBOL}").ravel(), return_inverse=True)[1]
    starts = suffix_array(names)
    per = width // _SYMBOL
    order = starts[starts % per == 0] // per
    sorted_right = right[order]
    differs = sorted_right[1:] != sorted_right[:-1]
    common = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), length)])
    # Hashes of the bytes before an anchor, grown by one byte at a time.
    before = np.zeros(n, np.uint64)
    sorted_left, position = left[order], np.arange(n)
    found = np.zeros((n, reach + 1), bool)
    for back in range(reach + 1):
        if back:
            before = mix(before * np.uint64(31) + sorted_left[:, back - 1] + np.uint64(back))
        alike = np.maximum.accumulate(np.where(common < length - back, position, 0))
        there = (n_left[order] >= back) & (n_right[order] >= length - back)
        twice = np.zeros(n + 1, bool)
        twice[1:n] = alike[1:] == alike[:-1]
        some = np.flatnonzero(there & (twice[:-1] | twice[1:]))
        if len(some):
            by = some[np.lexsort((order[some], before[some], alike[some]))]
            again = (alike[by[1:]] == alike[by[:-1]]) & (before[by[1:]] == before[by[:-1]])
            found[order[by[1:][again]], back] = True
    return found


def repeated_spans(docs: DataFrame, length: int = 100, seed: int = SEED) -> DataFrame:
    """(doc_id, begin, end): stretches of bytes that strings starting earlier cover; they may overlap.

    docs: columns doc_id (unique, not NULL) and text. seed: bytes that select
    anchors; shorter ones make fewer anchors but more chance meetings.
    """
    reach = length - seed
    texts = docs.select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(8, total // (16 << 20))  # for tasks of some ten megabytes
    kinds = {"seeds": np.uint64, "reaches": np.uint64, "docs": np.int64, "places": np.int64}

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors by seed. Of those equal in all their reach, only the first of a batch goes on."""
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_buffer(batch.column(1))
            parts = [(at, s, r) for at, s, r, _, _ in find_anchors(data, offsets, length, seed)]
            if not parts:
                continue
            at, seeds, reaches = map(np.concatenate, zip(*parts, strict=True))
            row = np.searchsorted(offsets, at, "right") - 1
            doc, place = ids[row], at - offsets[row]
            order = np.lexsort((place, doc, reaches, seeds))
            first = np.append(True, (seeds[order[1:]] != seeds[order[:-1]])
                              | (reaches[order[1:]] != reaches[order[:-1]]))
            ahead, known = order[first], order[~first]
            # The others are known to be repeated; they travel with a seed of 0 and are spread evenly.
            bucket = np.concatenate([mix(seeds[ahead]), mix(place[known].astype(np.uint64))]) % np.uint64(n_buckets)
            sent = np.concatenate([ahead, known])
            none = np.zeros(len(known), np.uint64)
            yield pa.RecordBatch.from_pandas(packed({
                "seeds": np.concatenate([seeds[ahead], none]), "reaches": np.concatenate([reaches[ahead], none]),
                "docs": doc[sent], "places": place[sent]}, bucket), preserve_index=False)

    def matched(group: pd.DataFrame) -> pd.DataFrame:
        """Anchors repeated in all their reach, and open ones, whose seed alone is."""
        seeds, reaches, doc, place = (unpacked(group[c], kinds[c]) for c in kinds)
        order = np.lexsort((place, doc, reaches, seeds))
        seeds, reaches, doc, place = seeds[order], reaches[order], doc[order], place[order]
        same_seed = seeds[1:] == seeds[:-1]
        again = np.append(False, same_seed & (reaches[1:] == reaches[:-1])) | (seeds == 0)
        group_of = np.cumsum(np.append(True, ~same_seed)) - 1
        variants = np.bincount(group_of, weights=~again)
        is_open = ~again & (variants[group_of] > 1)
        kept = again | is_open
        return pd.DataFrame({"doc_id": doc[kept], "mark": place[kept] * 2 + is_open[kept]})

    marks = stored(
        texts.mapInArrow(anchors, "bucket long, seeds binary, reaches binary, docs binary, places binary")
        .groupBy("bucket").applyInPandas(matched, "doc_id long, mark long")
        .groupBy("doc_id").agg(F.collect_list("mark").alias("marks")), "repeat-marks")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text around open anchors, by seed."""
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            marks = batch.column(2)
            values = marks.flatten().to_numpy()
            row = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy())
            row, place = row[values % 2 == 1], values[values % 2 == 1] // 2
            for begin in range(0, len(place), 50_000):
                r, p = row[begin:begin + 50_000], place[begin:begin + 50_000]
                at = offsets[r] + p
                n_left, n_right = np.minimum(p, reach), np.minimum(offsets[r + 1] - at, length)
                left = np.where(np.arange(reach) < n_left[:, None],
                                data[np.maximum(at[:, None] - 1 - np.arange(reach), 0)], 0)
                right = np.where(np.arange(length) < n_right[:, None],
                                 data[np.minimum(at[:, None] + np.arange(length), len(data) - 1)], 0)
                hashes = mix((right[:, :seed].astype(np.uint64) + np.uint64(1))
                             @ np.array([pow(0x9E3779B97F4A7C15, i, 2**64) for i in range(seed)], np.uint64))
                yield pa.RecordBatch.from_pandas(packed({
                    "docs": batch.column(0).to_numpy()[r], "places": p,
                    "n_left": n_left.astype(np.uint8), "n_right": n_right.astype(np.uint8),
                    "left": left.astype(np.uint8), "right": right.astype(np.uint8)},
                    hashes % np.uint64(n_buckets)), preserve_index=False)

    def resolved(group: pd.DataFrame) -> pd.DataFrame:
        doc, place = unpacked(group["docs"], np.int64), unpacked(group["places"], np.int64)
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        found = shared_starts(
            unpacked(group["left"], np.uint8).reshape(-1, reach)[order],
            unpacked(group["right"], np.uint8).reshape(-1, length)[order],
            unpacked(group["n_left"], np.uint8)[order], unpacked(group["n_right"], np.uint8)[order], length, seed)
        # Runs of neighbouring starts make one stretch.
        change = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        which, nearest = np.nonzero(change == 1)
        furthest = np.nonzero(change == -1)[1] - 1
        return pd.DataFrame({"doc_id": doc[which], "begin": place[which] - furthest,
                             "end": place[which] - nearest + length})

    around = (texts.join(marks.where(F.exists("marks", lambda m: m % 2 == 1)), "doc_id")
              .mapInArrow(edges, "bucket long, docs binary, places binary, n_left binary, n_right binary, "
                                 "left binary, right binary")
              .groupBy("bucket").applyInPandas(resolved, "doc_id long, begin long, end long"))
    whole = marks.select("doc_id", F.explode("marks").alias("mark")).where("mark % 2 = 0").select(
        "doc_id", F.greatest(F.expr("mark div 2") - reach, F.lit(0)).alias("begin"),
        (F.expr("mark div 2") + length).alias("end"))
    return whole.union(around)


def merged(begins: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The union of stretches, cut at ``size``, as maximal runs in order."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(np.minimum(ends[order], size))
    first = np.append(True, begins[1:] > ends[:-1])
    return begins[first], ends[np.append(first[1:], True)]


def remove_repeats(docs: DataFrame, length: int = 100, seed: int = SEED) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with the bytes left of each document.

    docs: columns doc_id and text; others are ignored. Texts count as UTF-8 bytes,
    NULL as empty. Of equal documents the one with the smallest id stays whole.
    Rows that repeat a doc_id or have none are documents of their own, those without
    one last. Cuts can fall inside a character, so ``kept`` is binary. Texts shorter
    than ``length`` never change.
    """
    return on_unique_ids(docs.select(F.col("doc_id").cast("long"), "text"), lambda texts: _remove(texts, length, seed))


def _remove(docs: DataFrame, length: int, seed: int) -> DataFrame:
    spans = (repeated_spans(docs, length, seed).groupBy("doc_id")
             .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                data = text.as_buffer()
                kept, runs, size = memoryview(data), 0, len(data)
                if begins.is_valid:
                    begin, end = merged(begins.values.to_numpy(), ends.values.to_numpy(), size)
                    edges = np.concatenate([[0], np.column_stack([begin, end]).ravel(), [size]])
                    kept, runs = b"".join(kept[a:b] for a, b in edges.reshape(-1, 2)), len(begin)
                rows.append((size, size - len(kept), runs, bytes(kept)))
            sizes, removed, runs, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.select("doc_id", text_or_empty().alias("text")).join(spans, "doc_id", "left")
            .select("doc_id", "text", "begins", "ends")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars``, if there, counted anew; other columns stay.

    Bytes of characters that a cut went through are left out. Documents of which
    nothing is left are dropped; those empty from the start stay.
    """
    return on_unique_ids(docs, lambda rows: _without_repeats(rows, length))


def _without_repeats(docs: DataFrame, length: int) -> DataFrame:

    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: bytes(b).decode(errors="ignore"))

    rest = "_" * (1 + max(map(len, docs.columns))) + "rest"  # no column has this name
    cut = _remove(docs, length, SEED).where("n_removed > 0").select("doc_id", readable("kept").alias(rest))
    joined = docs.join(cut, "doc_id", "left").where(F.col(rest).isNull() | (F.col(rest) != ""))
    changed = {"text": F.coalesce(rest, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length(rest).cast("long"), "n_chars")
    return joined.withColumns(changed).select(docs.columns)
