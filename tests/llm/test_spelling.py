"""Spelling variants against a brute force over all pairs of made-up words."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from feedlens.llm.spelling import count_words, hashed_words, near_words, reduced_hashes, spelling_forms


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_forms(words, ratio=5):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= ratio * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), form[w] and words[form[w]]))
    return out


def vocabulary():
    rng = random.Random(11)
    words = {}
    for _ in range(60):
        word = "".join(rng.choice("abcdeéßø") for _ in range(rng.choice([1, 6, 7, 12])))
        words[word] = rng.choice([5, 700, 20_000])
        for _ in range(6):
            at, letter = rng.randrange(len(word)), rng.choice("abcé\U0001F600")
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:],
                               word[:at] + letter + word[at + 1:]]) or letter
            words[word] = rng.choice([5, 25, 26, 130, 130])
    long = "ab" * 4_000
    return words | {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, long: 50, long + "c": 5, "x" + long[1:]: 9}


def test_forms_match_all_pairs(spark):
    words = vocabulary()
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    got = [tuple(r) for r in spelling_forms(table).collect()]
    assert len(got) == len(words) and set(got) == plain_forms(words)


def test_result_does_not_depend_on_the_symbols(spark):
    table = spark.createDataFrame(list(vocabulary().items())[:120], "word string, n int")
    few, many = ({tuple(r) for r in near_words(table, symbols).collect()} for symbols in (2, 20))
    assert few == many


def test_words_of_texts_are_counted(spark):
    texts = ["River RIVER river's étoile ÉTOILE", None, "", "日本 river-bed x×y", "ﬁsh " * 30_000, "a" * 50_000]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "river", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(2)
    want = Counter(run.translate({c: c + 32 for c in range(65, 91)}) for _, t, _ in rows
                   for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(count_words(docs).collect()) == want
    assert dict(count_words(docs, 6).collect()) == {w: n for w, n in want.items() if len(w) >= 6}


def test_no_words_and_null_words(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling_forms(nothing).collect() == []
    odd = spark.createDataFrame([(None, 3), ("", 2), ("a", 9)], "word string, n long")
    assert {tuple(r) for r in spelling_forms(odd).collect()} == {
        (None, None, None, 3, 0, None), ("", None, "", 2, 0, None), ("a", None, "a", 9, 0, None)}


def test_neighbourhood_holds_each_hash_once():
    codes = np.array([[97, 97, 97], [97, 98, 99]], np.uint32)
    _, around = reduced_hashes(codes, 8)
    for row in around:
        assert len(set(row[row > 0])) == (row > 0).sum()


def test_neighbourhoods_of_long_words_come_in_small_frames():
    words = pd.DataFrame({"word": ["ab" * 4_000, "river"], "n": [5, 9]})
    frames = list(hashed_words(iter([words]), 8, True))
    assert max(frame["word"].str.len().sum() for frame in frames) < 20_000_000
    _, around = reduced_hashes(np.frombuffer(("ab" * 4_000).encode("utf-32-le"), np.uint32).reshape(1, -1), 8)
    got = pd.concat(frames).query("n == 5")["reduced"]
    assert sorted(got) == sorted(around[around > 0].view(np.int64))
