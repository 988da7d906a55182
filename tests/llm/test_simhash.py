"""SimHash groups against a brute force over all pairs, with made-up texts and fingerprints."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedlens.llm.simhash import near_fingerprints, simhash, simhash_groups
from feedlens.operators.components import connected_components


def plain_simhash(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(items, near):
    """Smallest member of each item's group, by following all pairs."""
    label = {i: i for i in items}
    for a, b in combinations(items, 2):
        if near(a, b) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_fingerprints_connect_as_all_pairs_do(spark, radius):
    rng = random.Random(radius)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for value in list(prints):
        for bits in (1, 2, 3, 4):
            changed = value
            for bit in rng.sample(range(64), bits) if bits < 4 else range(8, 8 + radius):
                changed ^= 1 << bit
            prints.add(changed)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), radius)
    found = {p: p for p in signed} | {r.node: r.component for r in connected_components(links).collect()}
    assert found == groups_of(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius)


def test_groups_of_texts(spark):
    rng = random.Random(3)
    words = "river stone cloud amber field north candle winter paper silver".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 5, 60, 900]))) for _ in range(30)]
    texts += [t.replace("river", "rivers", 1) for t in texts] + [t.upper() for t in texts[:5]]
    texts += [None, "", " \t\n", "one", "One Two", "a\x1cb c d", "ΑΣ é İ x", "日本語 " * 50, "word " * 70_000]
    rows = [(i * 2 + 1, t, "x") for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (None, texts[7], "x"), (None, "a text of its own here", "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    prints = {t: plain_simhash(t) for _, t, _ in rows if t is None or len(t) < 100_000} | {
        "word " * 70_000: plain_simhash("word word word")}
    label = groups_of(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for doc, text, _ in rows:
        if doc is not None:
            at = label[prints[text]]
            smallest[at] = min(smallest.get(at, doc), doc)
    want = [(d, int(np.uint64(prints[t]).view(np.int64)), smallest.get(label[prints[t]])) for d, t, _ in rows]
    got = [tuple(r) for r in simhash_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_rows(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words_end_at_ascii_white_space_only():
    assert simhash("a\x0bb\x1cc d".encode()) == plain_simhash("a b\x1cc d")
    assert simhash(b"") == simhash(b" \r\n") == 0
