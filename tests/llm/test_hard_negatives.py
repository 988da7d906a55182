"""Hard negatives against a brute force over all rows of made-up vectors."""

import math
import random

import pytest

import feedlens.llm.hard_negatives as module
from feedlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain(rows, anchors, positives=5, negatives=10):
    def units(r):
        return [math.floor(256 * x) for x in r[1]]

    def usable(r):
        return None not in (r[0], r[1], r[2]) and all(x is not None and math.isfinite(x) for x in r[1])

    rows = [(r[0], units(r), r[2]) for r in rows if usable(r)]
    out = []
    for anchor in {r[0]: r for r in ((r[0], units(r), r[2]) for r in anchors if usable(r))}.values():
        scored = sorted(((-sum(a * b for a, b in zip(anchor[1], r[1], strict=False)), r[0], r[2])
                         for r in rows if r[0] != anchor[0]))
        for less, positive, _ in [s for s in scored if s[2] == anchor[2]][:positives]:
            inside = [s for s in scored if s[2] != anchor[2] and 30 * -less <= 100 * -s[0] <= 90 * -less]
            out += [(anchor[0], positive, i + 1, s[1], -less, -s[0]) for i, s in enumerate(inside[:negatives])]
    return sorted(out)


def vectors(seed, n=300, size=40):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rng.choice([0, 0, 1, 2, 3])
        rows.append((i * 3, [c + rng.gauss(0, 0.2) for c in centres[rng.choice([label, 1])]], label, "x"))
    return rows


ODD = [
    (7, None, 1, "x"), (8, [0.1] * 40, None, "x"), (None, [0.2] * 40, 1, "x"), (10, [math.nan] + [0.1] * 39, 1, "x"),
    (11, [math.inf] + [0.1] * 39, 1, "x"), (13, [None] + [0.1] * 39, 1, "x"), (14, [], 2, "x"), (16, [0.5] * 7, 2, "x"),
    (17, [0.0] * 40, 0, "x"), (19, [900.5] * 40, 1, "x"), (20, [-3e9] * 3, 3, "x"), (22, [2.0] * 40, 9, "x"),
]


@pytest.mark.parametrize("blocks", [(25_000, 25_000), (40, 7)])
def test_rows_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "_BLOCK", blocks[0])
    monkeypatch.setattr(module, "_BATCH", blocks[1])
    rows = vectors(1) + ODD
    anchors = rows[::20] + ODD
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(anchors, SCHEMA))
    assert sorted(map(tuple, got.collect())) == plain(rows, anchors)


def test_ties_go_to_the_smaller_id(spark):
    rows = [(i, [1.0, 0.5], i % 2, "x") for i in range(30)] + [(40 + i, [0.7, 0.5], i % 3, "x") for i in range(40)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, hard_negatives(frame, frame.where("vec_id % 10 = 0")).collect())) == plain(rows, rows[::10])


def test_repeated_rows_take_places_of_their_own(spark):
    rows = vectors(2, 40)
    frame = spark.createDataFrame(rows + rows[:10], SCHEMA)
    got = sorted(map(tuple, hard_negatives(frame, frame.where("vec_id = 6")).collect()))
    assert got and {r[2] for r in got} <= set(range(1, 11))


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(nothing, nothing).collect() == []
    rows = spark.createDataFrame(vectors(3, 20), SCHEMA)
    assert hard_negatives(rows, nothing).collect() == []
