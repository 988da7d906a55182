"""Groups of documents whose SimHash fingerprints differ in a few bits.

Fingerprints meet in the middle: each emits every variant within half the
radius, variants are shuffled, and equal ones prove that the fingerprints behind
them lie within the radius. Half of an odd radius leaves one bit over. So for
those, each variant is sent once for each quarter of its bits, to where all
variants that are equal outside that quarter meet; the ones a single bit apart
are then found by search.

Whatever meets is linked with the first of its kind, never with all others, so a
group of any size makes links in proportion to its fingerprints. One task gets a
bounded share of the variants, since even those that agree outside a quarter are
limited in number by their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.rolling import mix, packed, unpacked
from feedlens.llm.tables import join_groups, stored
from feedlens.operators.components import connected_components

_SEED = 42
_QUARTER = 16
_PART_VARIANTS = 4_000_000  # variants that one task looks at
_TURN = 1 << 16  # shingles, or fingerprints, looked at together


def simhash(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of a text's runs of ``words`` words, repeats included.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with
    fewer words is one run; one without any has fingerprint 0. A bit is set if more
    than half of the runs' hashes have it.
    """
    found = text.lower().split()
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(_SEED)), np.uint64, n)
    often = np.zeros(64, np.int64)
    for begin in range(0, n, _TURN):
        part = hashes[begin:begin + _TURN].view(np.uint8).reshape(-1, 8)
        often += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * often > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint's bits are those of a signed long."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_buffer().to_pybytes() if text.is_valid else b"", words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, fingerprint long")


def flips(most: int) -> np.ndarray:
    """Every choice of up to ``most`` of 64 bits."""
    return np.array([sum(1 << b for b in bits) for k in range(most + 1) for bits in combinations(range(64), k)],
                    np.uint64)


def variant_links(variants: np.ndarray, owners: np.ndarray, quarter: int | None, radius: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different owners within ``radius`` that connect all whose variants meet.

    Variants meet if they are equal or, given a quarter (0 to 3), if they differ in one of its bits.
    """
    if quarter:  # its bits become the lowest
        turn = np.uint64(quarter * _QUARTER)
        variants = (variants >> turn) | (variants << (np.uint64(64) - turn))
    order = np.lexsort((owners, variants))
    variants, owners = variants[order], owners[order]
    first = np.append(True, variants[1:] != variants[:-1])[:len(variants)]
    found = [(np.repeat(owners[first], np.diff(np.append(np.flatnonzero(first), len(owners)))), owners)]
    if quarter is not None:
        variants, owners = variants[first], owners[first]
        rest = variants >> np.uint64(_QUARTER)
        same = np.append(rest[1:] == rest[:-1], False)[:len(rest)]
        together = same | np.append(False, same[:-1])[:len(rest)]
        variants, owners = variants[together], owners[together]
        for bit in range(_QUARTER if len(variants) else 0):
            other = variants | np.uint64(1 << bit)
            at = np.minimum(np.searchsorted(variants, other), len(variants) - 1)
            hit = (variants[at] == other) & (other != variants)
            found.append((owners[hit], owners[at[hit]]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    verified = (a != b) & (np.bitwise_count(a ^ b) <= radius)
    pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)])[verified], axis=0)
    return pairs[:, 0], pairs[:, 1]


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``radius`` bits of each other.

    prints: distinct values in a column ``fingerprint``. Not every close pair is a
    link of its own, but each is connected by links between close ones.
    """
    half, odd = divmod(radius, 2)
    changes = flips(half)
    quarters = [None] if not odd else [0, 1, 2, 3]
    each = len(changes) * len(quarters)
    n_buckets = max(2, prints.count() * each // _PART_VARIANTS)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for begin in range(0, len(values), max(1, 16 * _TURN // len(changes))):
                some = values[begin:begin + max(1, 16 * _TURN // len(changes))]
                variants = (some[:, None] ^ changes).ravel()
                which = np.tile(np.arange(len(changes), dtype=np.uint16), len(some))
                for at, quarter in enumerate(quarters):
                    rest = variants if quarter is None else variants & ~np.uint64(0xFFFF << quarter * _QUARTER)
                    bucket = mix(rest) % np.uint64(n_buckets) * np.uint64(len(quarters)) + np.uint64(at)
                    yield pa.RecordBatch.from_pandas(
                        packed({"variants": variants, "which": which}, bucket), preserve_index=False)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        variants = unpacked(group["variants"], np.uint64)
        owners = variants ^ changes[unpacked(group["which"], np.uint16)]
        a, b = variant_links(variants, owners, quarters[int(group["bucket"].iloc[0]) % len(quarters)], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.select("fingerprint").mapInArrow(emit, "bucket long, variants binary, which binary")
            .groupBy("bucket").applyInPandas(meet, "a long, b long"))


def simhash_groups(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    docs: columns doc_id and text; others are ignored.
    radius: fingerprints that differ in at most so many bits link their documents.
    component_id: smallest doc_id that links lead to, the document's own included.

    NULL, empty and blank texts have fingerprint 0 and link like others. Repeated
    rows come back as often as they are there, in one group. A row without a doc_id
    keeps its group's smallest; that is NULL if none of the group has one.
    """
    described = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(described.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
                      "distinct-fingerprints")
    parts = connected_components(near_fingerprints(distinct, radius)).toDF("fingerprint", "component")
    placed = distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(smallest, "component").select("fingerprint", "n", "component_id")
    return join_groups(described, stored(groups, "fingerprint-groups"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
