"""Spelling variants: rare words one edit away from much more frequent ones.

Comparing every two words of a large vocabulary is out of the question, and so is
emitting all one-edit neighbours over a whole alphabet. So letters are first hashed
to a few symbols. Each word emits the one-edit neighbourhood of its reduced form,
a few dozen strings, as 64-bit hashes; these join the reduced vocabulary, and what
meets is verified on the words themselves. An edit of a word is at most one edit of
its reduced form, so no near word is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.rolling import mix
from feedlens.llm.tables import stored

# A word is a run of these: a-z once lower-cased, and U+00C0 to U+00FF. One byte each in Latin-1.
LETTERS = re.compile(rb"[a-z\xc0-\xff]+")
_BASE = 0x9E3779B97F4A7C15
_TURN = 1 << 20  # hashes made together
_LETTERS = 1 << 24  # letters of all words in a frame


def latin_bytes(text: str) -> bytes:
    """One byte for each code point, A-Z lower-cased; what isn't Latin-1 becomes a question mark."""
    return text.encode("latin-1", "replace").lower()


def count_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """(word, n): how often each word of at least ``least_length`` letters occurs in all texts.

    docs: a column text; NULL has no words. Words are maximal runs of A-Z, a-z and
    U+00C0 to U+00FF, of which only A-Z are lower-cased. Each batch of texts is
    counted before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                words.update(LETTERS.findall(latin_bytes(text or "")))
            kept = {w.decode("latin-1"): n for w, n in words.items() if len(w) >= least_length}
            yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())],
                                             ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced_hashes(codes: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of reduced words, and of all that one edit over the symbols makes of each, itself first.

    codes: one row of code points for each word, all of one length. Repeated
    neighbours of a word are 0.
    """
    reduced = (mix(codes.astype(np.uint64)) % np.uint64(symbols)).astype(np.uint64)
    n, length = reduced.shape
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(length + 1, _BASE, np.uint64)))
    values = mix(np.arange(1, symbols + 1, dtype=np.uint64))  # of the symbols in the polynomial
    terms = values[reduced.astype(np.int64)]
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(terms * powers[:length], axis=1)], axis=1)
    total = before[:, -1:]
    # One place earlier for what follows a deleted letter, one later for what follows an inserted one.
    inverse = np.uint64(pow(_BASE, -1, 2**64))
    deleted = before[:, :-1] + (total - before[:, 1:]) * inverse
    inserted = [before + (total - before) * powers[1] + v * powers[:length + 1] for v in values]
    replaced = [total + (v - terms) * powers[:length] for v in values]
    # The length goes into the hash, too.
    sizes = [(total, length), (deleted, length - 1), *((r, length) for r in replaced), *((i, length + 1) for i in inserted)]
    around = np.concatenate([mix(part + np.uint64(size)) | np.uint64(1) for part, size in sizes], axis=1)
    own = around[:, 0].copy()
    around.sort(axis=1)
    around[:, 1:][around[:, 1:] == around[:, :-1]] = 0
    return own, around


def hashed_words(frames: Iterator[pd.DataFrame], symbols: int, neighbours: bool) -> Iterator[pd.DataFrame]:
    """(reduced, word, n): hashes of each reduced word, or with ``neighbours`` of its whole neighbourhood.

    A neighbourhood grows with its word and repeats it in each row, so frames are cut by their letters.
    """
    for frame in frames:
        lengths = frame["word"].str.len().to_numpy()
        for length in np.unique(lengths):
            alike = frame[lengths == length]
            turn = max(1, _TURN // int((length + 1) * (2 * symbols + 1)))
            size = max(1, _LETTERS // int(length))
            for begin in range(0, len(alike), turn):
                some = alike.iloc[begin:begin + turn]
                codes = np.frombuffer("".join(some["word"]).encode("utf-32-le", "surrogatepass"), np.uint32)
                own, around = reduced_hashes(codes.reshape(len(some), length), symbols)
                row, at = np.nonzero(around) if neighbours else (np.arange(len(some)), None)
                reduced = (around[row, at] if neighbours else own).view(np.int64)
                word, n = some["word"].to_numpy(), some["n"].to_numpy()
                for first in range(0, len(row), size):
                    rows = row[first:first + size]
                    yield pd.DataFrame({"reduced": reduced[first:first + size], "word": word[rows], "n": n[rows]})


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """(word, n, near, near_n) for every two words that one edit leads between, in both directions.

    words: distinct values in a column word, and a number n. An edit inserts, deletes or replaces one code point.
    symbols: letters are hashed to so many; fewer make smaller neighbourhoods and more pairs to verify.
    """

    schema = "reduced long, word string, n long"
    words = words.select("word", F.col("n").cast("long")).where("word != ''")
    around = words.mapInPandas(lambda frames: hashed_words(frames, symbols, True), schema)
    own = words.mapInPandas(lambda frames: hashed_words(frames, symbols, False), schema).toDF("reduced", "near", "near_n")
    # Words of one edit differ by at most one in length; levenshtein gives -1 above its limit.
    return (around.join(own, "reduced")
            .where((F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "n", "near", "near_n"))


def spelling_forms(words: DataFrame, ratio: int = 5, symbols: int = 8) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words``.

    words: distinct values in a column word, and how often each occurs in n.
    form: the most frequent near word (the first by code points of equally frequent
    ones) if it occurs at least ``ratio`` times as often as the word; else NULL.
    root: where forms lead to in the end; the word itself if it has none.
    n_near: number of near words; form_n: how often the form occurs.
    NULL and empty words have no near words and stay their own root.
    """
    words = stored(words.select("word", F.col("n").cast("long")), "vocabulary")
    near = (near_words(words, symbols).groupBy("word", "n")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
            .select("word", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best")))
    found = stored(words.join(near, "word", "left").select(
        "word", F.col("best.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-F.col("best.less")).alias("form_n")), "word-forms")
    # A form occurs at least ratio times as often, so chains are short; each turn doubles the steps taken.
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.toDF("root", "beyond")
        moved = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"),
                                                                F.col("beyond").isNotNull().alias("moved")), "word-roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
