"""Groups of near-duplicate documents by a metric-space join on word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
the threshold. One minus that similarity is a metric, so distances to a pivot
bound all others.

Documents gather in regions round pivots: of all that share one of their rarest
shingles, the first is the pivot. Two that link share many of those, so a
document with few shared ones is alone, and one with many can do without the
regions that it has least in common with. Inside a region, further pivots are chosen until each document lies within the radius of
one. Documents near the same pivot are connected already. Where two pivots stay
apart, the triangle inequality tells which documents at the boundary could still
link, and those are joined exactly in the same way.

Regions too large for one task are split. What is connected with the pivot in its
part needs no more comparing with its like. What stays apart is dealt into blocks by
its distance to the pivot, and each two blocks that links can lead between meet in
a task of their own. So no task outgrows its share, however many stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.components import connected_components
from feedlens.llm.rolling import SPACES, mix, packed, run_hashes, text_buffer, unpacked, word_hashes
from feedlens.llm.tables import join_groups, on_unique_ids, stored, with_likely_keys

# Documents of a region that one task joins, their shingles, and bytes of text looked at together.
_PART, _PART_SHINGLES, _TURN = 4_000, 3_000_000, 1 << 20
# Shingles of the corpus for each bucket in which documents meet. A task holds a bucket several times over.
_BUCKET = 1_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``words`` words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    with fewer words has one shingle, all its words; one without any has none.
    """
    data, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _TURN, "right")) - 1)
        last = min(last, len(texts))
        bounds = offsets[row:last + 1] - offsets[row]
        begins, _, hashes = word_hashes(data[offsets[row]:offsets[last]], bounds, SPACES)
        firsts = np.searchsorted(begins, bounds)
        mixed = run_hashes(hashes, words)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            if b - a >= words:
                yield np.unique(mixed[a:b - words + 1])
            elif b > a:
                yield np.frombuffer(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), np.uint64)
            else:
                yield np.empty(0, np.uint64)
        row = last


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


class Region:
    """Documents of one region with their sets, and what is known to be connected."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.mask = np.zeros(int(self.codes.max()) + 1, bool)
        self.percent, self.radius = percent, 1 - percent / 100
        self.label = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def shared(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Sizes of the intersections of ``pivot`` with the others."""
        own = self.codes[self.starts[pivot]:self.starts[pivot + 1]]
        self.mask[own] = True
        if len(others) == len(self.sizes):
            out = np.add.reduceat(self.mask[self.codes], self.starts[:-1], dtype=np.int64)[others]
        else:
            at = np.repeat(self.starts[others] - np.append(0, np.cumsum(self.sizes[others])[:-1]), self.sizes[others])
            firsts = np.append(0, np.cumsum(self.sizes[others])[:-1])
            out = np.add.reduceat(self.mask[self.codes[at + np.arange(len(at))]], firsts, dtype=np.int64)
        self.mask[own] = False
        return out

    def measure(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Distances of the others to ``pivot``; those within the radius become connected with it."""
        common = self.shared(pivot, others)
        union = self.sizes[pivot] + self.sizes[others] - common
        near = others[100 * common >= self.percent * union]
        for label in np.setdiff1d(self.label[near], self.label[pivot]):
            self.links.append((pivot, int(near[self.label[near] == label][0])))
            self.label[self.label == label] = self.label[pivot]
        return 1 - common / union

    def join(self, members: np.ndarray) -> None:
        """Connect all members that links lead between."""
        pivots: list[int] = []
        distances: list[np.ndarray] = []
        home = np.full(len(members), -1)
        while len(free := np.flatnonzero(home < 0)):
            pivots.append(int(members[free[0]]))
            distances.append(self.measure(pivots[-1], members))
            home[(home < 0) & (distances[-1] <= self.radius + 1e-9)] = len(pivots) - 1
            home[free[0]] = len(pivots) - 1
        reach = 2 * self.radius + 1e-9
        # A pivot alone in its region has been measured against all.
        full = np.flatnonzero(np.bincount(home, minlength=len(pivots)) > 1)
        for i, a in enumerate(full):
            for b in full[i + 1:]:
                if self.label[pivots[a]] == self.label[pivots[b]]:
                    continue
                left = members[(home == a) & (distances[b] <= reach)]
                right = members[(home == b) & (distances[a] <= reach)]
                if len(left) and len(right):
                    few, many = sorted((left, right), key=len)
                    for one in few:
                        self.measure(int(one), many)


def _shares(most: int, shingles: int) -> Column:
    """Into how many parts a group of rows with a ``size`` goes, with up to so many rows and shingles in each."""
    return F.greatest(F.ceil(F.count("*") / most), F.ceil(F.sum("size") / shingles))


def block_meetings(members: DataFrame, most: int = _PART, shingles: int = _PART_SHINGLES) -> DataFrame:
    """(doc_id, head, pivot, part): which documents of split regions meet again, about ``most`` in a part.

    members: columns pivot, head, doc_id, size, apart and band, without the heads.
    band: distance to the head in whole radii; documents that link differ by one at most.
    Every two documents meet that can link and of which one at least is apart.
    """
    cell = ["pivot", "head", "apart", "band"]
    blocks = members.groupBy(cell).agg(_shares(max(1, most // 2), max(1, shingles // 2)).alias("blocks"))
    each = blocks.select(*cell, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    place = F.struct("apart", "band", "block")
    one, other = each.select("pivot", "head", place.alias("one")), each.select("pivot", place.alias("other"))
    pairs = (one.join(other, "pivot")
             .where("one <= other AND other.apart AND abs(one.band - other.band) <= 1")
             .withColumn("part", F.xxhash64("one", "other")))
    visits = pairs.select("pivot", "part", F.explode(F.array_distinct(F.array("one", "other"))).alias("at")).select(
        "pivot", "part", "at.*")
    dealt = members.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), "blocks"))
    return (dealt.join(visits, ["pivot", "apart", "band", "block"]).select("doc_id", "head", "pivot", "part")
            .union(pairs.select(F.col("head").alias("doc_id"), "head", "pivot", "part")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, most: int = _PART) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    docs: columns doc_id and text; others are ignored.
    percent: two documents link if 100 * shared >= percent * all shingles of both.
    most: about so many documents are compared in one task; the result doesn't depend on it.
    component_id: smallest doc_id that links lead to, the document's own included.
    Documents that are NULL, empty or without words have no shingles and no links.
    Rows that repeat a doc_id or have none are documents of their own; a group's
    component_id is NULL only if none of its rows has a doc_id.
    """
    return on_unique_ids(docs.select(F.col("doc_id").cast("long"), "text"),
                         lambda texts: _groups(texts, words, percent, most), ("doc_id", "component_id"))


def _groups(texts: DataFrame, words: int, percent: int, most: int) -> DataFrame:

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _digest(s)) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in sets], pa.int64()), pa.array([d for _, d in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest"])

    described = stored(texts.mapInArrow(sizes, "doc_id long, n_shingles long, digest binary"), "shingle-counts")
    # Documents with equal sets are one from here on, named by the first.
    classes = stored(described.where("n_shingles > 0").groupBy("digest")
                     .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "equal-sets")

    total = described.agg(F.sum("n_shingles"), F.count("*")).first()
    n_buckets = max(8, (total[0] or 0) // _BUCKET)
    common = _common_shingles(texts, words, total[1])
    shared_common = texts.sparkSession.sparkContext.broadcast(common)

    def rarest(shingles: np.ndarray) -> np.ndarray:
        """So many of a set's shingles that it has over ``1 - threshold`` of the smaller set's size
        in common with those of any set it links with."""
        n = len(shingles) - (percent * len(shingles) + 99) // 100 + (100 - percent) * len(shingles) // 100 + 1
        often = shared_common.value
        if len(often):
            at = np.minimum(np.searchsorted(often, shingles), len(often) - 1)
            is_common = often[at] == shingles
            shingles = np.concatenate([shingles[~is_common], shingles[is_common]])
        return shingles[:n]

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            first: dict[bytes, tuple[int, np.ndarray, int]] = {}
            for doc, shingles in zip(ids.tolist(), shingle_sets(batch.column(1), words), strict=True):
                if len(shingles):
                    key = _digest(shingles)
                    if key not in first or doc < first[key][0]:
                        first[key] = (doc, rarest(shingles), len(shingles))
            if not first:
                continue
            docs_, parts, lengths = zip(*first.values(), strict=True)
            each = [len(p) for p in parts]
            keys = np.concatenate(parts)
            yield pa.RecordBatch.from_pandas(packed({
                "keys": keys, "docs": np.repeat(np.array(docs_, np.int64), each),
                "sizes": np.repeat(np.array(lengths, np.int32), each)},
                mix(keys) % np.uint64(n_buckets)), preserve_index=False)

    def gathered(group: pd.DataFrame) -> pd.DataFrame:
        """Each document with its pivots and how many rare shingles it shares in their groups."""
        keys, doc = unpacked(group["keys"], np.uint64), unpacked(group["docs"], np.int64)
        size = unpacked(group["sizes"], np.int32).astype(np.int64)
        order = np.lexsort((doc, size, keys))
        keys, doc, size = keys[order], doc[order], size[order]
        # Sets of too different sizes can't link, so a gap in size ends a group.
        new = np.append(True, (keys[1:] != keys[:-1]) | (100 * size[:-1] < percent * size[1:]))[:len(keys)]
        at = np.flatnonzero(new)
        members = np.diff(np.append(at, len(doc)))
        pivot = np.repeat(np.minimum.reduceat(doc, at), members)
        met = np.repeat(members > 1, members)
        frame = pd.DataFrame({"pivots": pivot[met], "docs": doc[met], "sizes": size[met]})
        frame = frame.groupby(["pivots", "docs", "sizes"]).size().reset_index(name="hits")
        columns = {name: frame[name].to_numpy(np.int64) for name in frame}
        return packed(columns, mix(columns["docs"].astype(np.uint64)) % np.uint64(n_buckets))

    # With t for the threshold, documents that link share over (1 - t) of the smaller one's size, and that
    # is at least t of the larger one's. Each may leave out pivots with up to (1 - t) t / (1 + t) of its own
    # size: together that is less than what they share, so one pivot at least stays common to both.
    t = percent / 100

    def chosen(group: pd.DataFrame) -> pd.DataFrame:
        """The pivots that each document needs; none for one that shares too little to link."""
        frame = pd.DataFrame({name: unpacked(group[name], np.int64) for name in ("pivots", "docs", "sizes", "hits")})
        frame = (frame.groupby(["docs", "pivots", "sizes"], as_index=False)["hits"].sum()
                 .sort_values(["docs", "hits", "pivots"]))
        own = frame.groupby("docs")["hits"]
        enough = own.transform("sum") > (1 - t) * t * frame["sizes"] - 1e-6
        needed = (own.cumsum() > (1 - t) * t / (1 + t) * frame["sizes"] - 1e-6) | (frame["pivots"] == frame["docs"])
        kept = frame[enough & needed]
        return pd.DataFrame({"pivot": kept["pivots"], "doc_id": kept["docs"], "size": kept["sizes"]})

    met = stored(
        texts.mapInArrow(postings, "bucket long, keys binary, docs binary, sizes binary").groupBy("bucket")
        .applyInPandas(gathered, "bucket long, pivots binary, docs binary, sizes binary, hits binary")
        .groupBy("bucket").applyInPandas(chosen, "pivot long, doc_id long, size long")
        .join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "regions")
    # A pivot without links may have left its region; the first document there takes its place, in every part.
    parts = (met.groupBy("pivot").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"),
                                       _shares(most, _PART_SHINGLES).alias("parts"))
             .where("n > 1").drop("n"))
    places = (met.join(parts, "pivot").where("doc_id != head")
              .select("doc_id", "head", "pivot", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
              .union(parts.select(F.col("head").alias("doc_id"), "head", "pivot",
                                  F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))))

    def with_sets(rows: DataFrame) -> DataFrame:
        """(pivot, part, head, doc_id, shingles) for rows of (doc_id, pivot, part, head)."""

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    some = batch.slice(at, 500)
                    sets = pa.array([s.tobytes() for s in shingle_sets(some.column(1), words)], pa.binary())
                    counts = some.column(2).value_lengths().to_numpy()
                    row = np.repeat(np.arange(len(counts)), counts)
                    wanted = some.column(2).flatten()
                    for begin in range(0, len(row), 2000):
                        few, its = pa.array(row[begin:begin + 2000]), wanted.slice(begin, 2000)
                        yield pa.RecordBatch.from_arrays(
                            [its.field("pivot"), its.field("part"), its.field("head"), some.column(0).take(few),
                             sets.take(few)], ["pivot", "part", "head", "doc_id", "shingles"])

        wanted = rows.groupBy("doc_id").agg(F.collect_list(F.struct("pivot", "part", "head")).alias("places"))
        likely = with_likely_keys(texts, rows.select("doc_id").distinct(), "doc_id")
        return (likely.join(wanted, "doc_id").select("doc_id", "text", "places")
                .mapInArrow(fill, "pivot long, part long, head long, doc_id long, shingles binary"))

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        """Links that connect a region's part, and a row with a = b for each document not near its head:
        whether it is apart from it, and its band."""
        ids = group["doc_id"].to_numpy()
        region = Region([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        pivot = int(np.flatnonzero(ids == group["head"].iloc[0])[0])
        region.join(np.append(pivot, np.delete(np.arange(len(ids)), pivot)))
        links = np.array(region.links, np.int64).reshape(-1, 2)
        common = region.shared(pivot, np.arange(len(ids)))
        union = region.sizes[pivot] + region.sizes - common
        band = 100 * (union - common) // (union * max(1, 100 - percent))
        apart = region.label != region.label[pivot]
        far = np.flatnonzero(apart | (band > 0))
        none = np.zeros(len(links), np.int64)
        return pd.DataFrame({
            "pivot": group["pivot"].iloc[0], "a": np.append(ids[links[:, 0]], ids[far]),
            "b": np.append(ids[links[:, 1]], ids[far]), "apart": np.append(none > 0, apart[far]),
            "band": np.append(none, band[far])})

    def linked(rows: DataFrame) -> DataFrame:
        return with_sets(rows).groupBy("pivot", "part").applyInPandas(
            joined, "pivot long, a long, b long, apart boolean, band long")

    found = stored(linked(places), "region-links")
    links = found.where("a != b").select("a", "b")
    split = parts.where("parts > 1").select("pivot", "head")
    far = found.where("a = b").join(split, "pivot", "left_semi").select("pivot", F.col("a").alias("doc_id"), "apart", "band")
    if not far.where("apart").isEmpty():
        members = (met.join(split.join(far.where("apart").select("pivot").distinct(), "pivot", "left_semi"), "pivot")
                   .where("doc_id != head").join(far, ["pivot", "doc_id"], "left")
                   .select("pivot", "head", "doc_id", "size", F.coalesce("apart", F.lit(False)).alias("apart"),
                           F.coalesce("band", F.lit(0)).alias("band")))
        again = block_meetings(stored(members, "split-regions"), most)
        links = links.union(linked(again).where("a != b").select("a", "b"))
    parts = connected_components(links).toDF("first", "component")
    groups = (classes.join(parts, "first", "left")
              .select("digest", "n", F.coalesce("component", "first").alias("component_id")))
    return (join_groups(described.where("n_shingles > 0"), stored(groups, "shingle-groups"), "digest")
            .select("doc_id", "n_shingles", "component_id")
            .union(described.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def _common_shingles(texts: DataFrame, words: int, n_docs: int, sample: int = 20_000) -> np.ndarray:
    """Shingles that more than one in a thousand documents hold, estimated from about ``sample`` of them.

    They only steer which shingles count as rare, and so the cost of the join,
    never its result. Their number is at most a thousand times the mean set size.
    """
    part = min(1.0, sample / max(1, n_docs))
    least = max(4, int(n_docs * part / 1000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), words))
            shingles, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64),) * 2
            often = n > 1
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often].astype(np.int64))],
                                             ["shingle", "n"])

    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < F.lit(part * 2**32)).select("text")
    rows = (chosen.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))
