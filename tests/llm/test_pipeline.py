"""The corpus pipeline over small made-up tables with odd rows and columns named like its own."""

import random

import pytest

from corpus_pipeline import STAGES, run
from feedlens.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, copy int, times int"


def prose(rng, n):
    return " ".join(f"{rng.choice(['river', 'stone', 'cloud', 'amber'])}{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module", autouse=True)
def batches_of_other_tests(spark):
    """The first stage sets the size of batches for the whole session."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng = random.Random(6)
    # An invented stem marks the toxic texts.
    texts = [prose(rng, 60) + (" zurkel" * 4 if i % 5 == 0 else "") for i in range(200)]
    rows = [(i, t, "en", "ab"[i % 2], len(t), "kept", 7, None) for i, t in enumerate(texts)]
    rows += [rows[1], (None, texts[2], None, None, None, None, None, None), (None, None, "en", "a", 0, None, None, None),
             (900, "", "en", "a", 0, "kept", 7, None), (901, texts[3] + " more", "en", "a", 400, "kept", 7, None)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_keeps_what_it_should(spark, root):
    docs = read_table(spark, root, "documents")
    stages = dict(STAGES)
    clean = stages["toxicity"](spark, docs, root)
    assert clean.columns == docs.columns
    ids = [r.doc_id for r in clean.collect()]
    assert {i for i in ids if i is not None and i < 200} == {i for i in range(200) if i % 5}
    assert ids.count(1) == 2 and ids.count(None) == 2
    alone = stages["near duplicates"](spark, clean, root)
    assert alone.columns == docs.columns
    ids = [r.doc_id for r in alone.collect()]
    assert sorted(i for i in ids if i is not None) == [i for i in range(200) if i % 5] + [900] and ids.count(None) == 1
    rest = stages["repeated passages"](spark, clean, root)  # of the row loaded twice, one stays whole
    assert rest.columns == docs.columns and [r.n_chars for r in rest.where("doc_id = 1").collect()] == [
        docs.where("doc_id = 1").first().n_chars]
    mixed = stages["source mix"](spark, clean, root)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_whole_run_and_empty_tables(spark, root, tmp_path):
    assert run(spark, root).where("restored").count() > 0
    for name in ("documents", "labels"):
        read_table(spark, root, name).where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert run(spark, str(tmp_path)).count() == 0


def test_a_run_leaves_the_size_of_batches_as_it_was(spark, root):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, "7000")
    run(spark, root)
    assert spark.conf.get(name) == "7000"
