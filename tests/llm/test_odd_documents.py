"""Repeated rows, rows without an id and corpora without copies, through every operator on documents."""

import os
import random

import pytest

from feedlens.llm.jaccard_join import near_duplicate_groups
from feedlens.llm.mixing import mix_sources
from feedlens.llm.repeats import remove_repeats, without_repeats
from feedlens.llm.tables import join_groups, with_likely_keys
from feedlens.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, source string"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: 1 was loaded twice, 2 has two texts, and three rows have no id."""
    rng = random.Random(9)
    one, two, three, four = (prose(rng, 60) for _ in range(4))
    return [(1, one, "a"), (1, one, "a"), (2, two, "b"), (2, three, "b"), (None, one, "a"), (None, four, None),
            (None, None, None), (3, "", "a")]


def test_groups(spark, rows):
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 56, 1), (1, 56, 1), (None, 56, 1), (2, 56, 2), (2, 56, 2), (None, 56, None), (None, 0, None), (3, 0, 3)], key=str)


def test_unrelated_documents_stay_alone(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, prose(rng, 50), "a") for i in range(200)], SCHEMA)
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {(i, i) for i in range(200)}


def test_first_copy_stays_whole(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    sizes = [len((t or "").encode()) for _, t, _ in rows]
    assert got == sorted([(1, sizes[0], 0), (1, sizes[0], sizes[0]), (2, sizes[2], 0), (2, sizes[3], 0),
                          (0, sizes[0], sizes[0]), (0, sizes[5], 0), (0, 0, 0), (3, 0, 0)])
    assert sorted(map(tuple, without_repeats(docs).collect()), key=str) == sorted(
        [r for i, r in enumerate(rows) if i not in (1, 4)], key=str)


def test_each_row_is_counted_and_mixed_once(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in counts) == sorted((d or 0, len((t or "").encode())) for d, t, _ in rows)
    mixed = mix_sources(docs).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in mixed) == sorted((d or 0, len((t or "").split())) for d, t, _ in rows)


def test_groups_of_any_size_are_joined(spark):
    rows = spark.range(5000).selectExpr("id", "if(id < 3000, -1, id) AS key")
    groups = rows.groupBy("key").count().selectExpr("key", "count AS n", "key * 2 AS twice")
    assert {(r.id, r.twice) for r in join_groups(rows, groups, "key").collect()} == {
        (i, -2 if i < 3000 else 2 * i) for i in range(5000)}


def test_wanted_keys_are_never_left_out(spark):
    rows, wanted = spark.range(20_000), spark.range(0, 20_000, 100)
    kept = {r.id for r in with_likely_keys(rows, wanted, "id").collect()}
    assert set(range(0, 20_000, 100)) <= kept and len(kept) < 400
    assert with_likely_keys(rows, wanted.where("id < 0"), "id").isEmpty()
