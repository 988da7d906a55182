"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, letters that look like Latin ones made
Latin, digits written for letters turned back. An Aho-Corasick automaton then
finds every entry of the lexicon in one pass. Entries are whole words and word
stems, weighted by how much more often toxic texts hold them; a hit inside an
exception phrase doesn't count. The sum of weights is set against the length of
the text and turned into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

# Cyrillic and Greek letters with the Latin letters they look like.
_LOOKALIKES = dict(zip("авеёкмнорстухіїјѕԁһցԛԝαβεικνορτυχ",
                       "abeekmhopctyxiijsdhgqwabeikvoptux", strict=True))
# Digits and signs written for letters.
_SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}
_FULL_WIDTH = {chr(0xFF41 + i): chr(ord("a") + i) for i in range(26)}
_BREAKS = {chr(c): " " for c in range(128) if not chr(c).isalnum() and chr(c) != "@"}
_INVISIBLE = dict.fromkeys("​‌‍⁠﻿­", "")
_FOLD = str.maketrans(_BREAKS | _LOOKALIKES | _SUBSTITUTES | _FULL_WIDTH | _INVISIBLE)

STEMS = range(4, 8)


def fold(text: str | None) -> str:
    """Lower-cased text with look-alikes and digit substitutions undone, and a space at both ends."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicLexicon:
    """What a score needs.

    weights: entry to weight; an entry ending in ``*`` is a stem, which any
    word may begin with. exceptions: phrases of folded words in which hits
    don't count. slope and offset: of the logistic curve over ``strength``.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -1.0


class Matcher:
    def __init__(self, lexicon: ToxicLexicon) -> None:
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            key = f" {entry[:-1]}" if entry.endswith("*") else f" {entry} "
            self.automaton.add_word(key, (len(key), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Start of each word hit to its largest weight, without those in exception phrases."""
        if not len(self.automaton):
            return {}
        found: dict[int, float] = {}
        excused = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        for first, last in excused:
            for start in [s for s in found if first <= s < last]:
                del found[start]
        return found

    def strength(self, text: str | None) -> float:
        """Log of one plus the weight found for a hundred words."""
        folded = fold(text)
        found = self.hits(folded)
        return math.log1p(100 * sum(found.values()) / max(1, len(folded.split()))) if found else 0.0

    def score(self, text: str | None) -> float:
        z = self.lexicon.slope * self.strength(text) + self.lexicon.offset
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def _fit_curve(strengths: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([strengths, np.ones(len(strengths))])
    beta = np.zeros(2)
    ridge = np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (toxic - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def learn_lexicon(labelled: DataFrame, sample: int = 20_000, least_docs: int = 8,
                  least_weight: float = 2.5) -> ToxicLexicon:
    """A lexicon with its weights, exceptions and curve from labelled texts.

    labelled: columns doc_id, text and toxic (0 or 1; NULL rows are left out).
    sample: at most about so many labelled rows are used, chosen by a hash of
    doc_id; this bounds what is gathered. least_docs and least_weight: an entry
    needs so many toxic texts, and such log odds of a toxic over a clean text.

    Without toxic or without clean texts the lexicon is empty and every score
    is the share of toxic texts.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")
    part = min(1.0, sample / max(1, rows.count()))
    limit = F.lit(part * 2**32)
    texts = stored(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < limit)
                   .select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity-sample")
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    share = math.log((bad + 0.5) / (good + 0.5))
    if not bad or not good:
        return ToxicLexicon({}, offset=share)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (b[i:i + 400] for b in batches for i in range(0, len(b), 400)):
            seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(part["text"], part["toxic"], strict=True):
                words = set(fold(text).split())
                stems = {f"{w[:k]}*" for w in words for k in STEMS if len(w) >= k}
                seen[toxic].update(words | stems)
            yield pd.DataFrame([(e, seen[1][e], c) for e, c in seen[0].items()]
                               + [(e, c, 0) for e, c in seen[1].items() if e not in seen[0]],
                               columns=["entry", "bad", "good"])

    weight = (F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1)))
    strong = {r["entry"]: r["weight"] for r in
              texts.mapInPandas(entries, "entry string, bad long, good long")
              .groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where(F.col("bad") >= least_docs).withColumn("weight", weight)
              .where(F.col("weight") >= least_weight).select("entry", "weight").collect()}
    weights: dict[str, float] = {}
    for entry in sorted(strong, key=lambda e: (len(e), e)):  # a stem speaks for its longer forms
        stem = entry.rstrip("*")
        if not any(weights.get(f"{stem[:k]}*", 0.0) >= strong[entry] - 1 for k in STEMS if k <= len(stem)):
            weights[entry] = strong[entry]

    first = ToxicLexicon(weights)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(first)
        for batch in batches:
            seen: Counter[tuple[str, int]] = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                folded = fold(text)
                around = set()
                for start in matcher.hits(folded):
                    word, *after = folded[start:start + 200].split()[:2]
                    before = folded[max(0, start - 100):start].split()[-1:]
                    around |= {f"{word} {w}" for w in after} | {f"{w} {word}" for w in before}
                seen.update((phrase, toxic) for phrase in around)
            yield pd.DataFrame([(p, t, c) for (p, t), c in seen.items()], columns=["phrase", "toxic", "n"])

    by_label = (texts.mapInPandas(phrases, "phrase string, toxic int, n long").groupBy("phrase")
                .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"),
                     F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")))
    exceptions = frozenset(
        r["phrase"] for r in by_label.where((F.col("good") >= least_docs)
                                            & (F.col("good") * bad > F.col("bad") * good))
        .select("phrase").collect())
    second = ToxicLexicon(weights, exceptions)

    def strengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(second)
        for batch in batches:
            yield pd.DataFrame({"strength": [matcher.strength(t) for t in batch["text"]],
                                "toxic": batch["toxic"]})

    points = texts.mapInPandas(strengths, "strength double, toxic int").toPandas()
    slope, offset = _fit_curve(points["strength"].to_numpy(), points["toxic"].to_numpy(float))
    return ToxicLexicon(weights, exceptions, slope, offset)


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, higher for texts likelier toxic.

    Only the column text is looked at; all others stay, but for an older column
    of that name. NULL, empty and repeated texts are scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(shared.value)
        for texts in parts:
            yield pd.Series([matcher.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score("text"))
