"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, root) and works on everything its predecessor
kept. All but the last return the columns of ``documents``; ``root`` is the
folder with the tables that a stage may learn from.

Run it on a cluster session whose spark.checkpoint.dir all executors share:

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.jaccard_join import near_duplicate_groups
from feedlens.llm.mixing import mix_sources
from feedlens.llm.piece_codec import encode_documents
from feedlens.llm.queries import tokenizer_file
from feedlens.llm.repeats import without_repeats
from feedlens.llm.tables import on_unique_ids, stored
from feedlens.llm.toxicity import learn_lexicon, score_toxicity
from feedlens.sources.tables import read_table

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the lexicon learnt from the labels doesn't hold for toxic.

    As the first stage it also sets how many rows Python workers get at once, for
    the whole session: texts are long, and the workers keep what they once needed.
    :func:`run` restores the session's own number at its end.
    """
    spark.conf.set(BATCH_ROWS, "1000")
    labelled = (read_table(spark, root, "documents").select("doc_id", "text")
                .join(read_table(spark, root, "labels").select("doc_id", "toxic"), "doc_id"))
    # The score gets a column that the documents don't have.
    scored = score_toxicity(docs.select(F.struct("*").alias("document"), "text"), learn_lexicon(labelled))
    return scored.where("toxicity < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates, and all that are alone.

    Rows that repeat a doc_id or have none are documents of their own, so of a row
    that was loaded twice one stays.
    """

    def firsts(rows: DataFrame) -> DataFrame:
        first = near_duplicate_groups(rows).where("doc_id = component_id").select("doc_id")
        return rows.join(first, "doc_id", "left_semi").select(rows.columns)

    return on_unique_ids(docs, firsts)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    return without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them; each copy is a row.

    Documents stay whole: one that a block's edge goes through is in if most of it is.
    """

    def copies(rows: DataFrame) -> DataFrame:
        times = (mix_sources(rows).where("taken > 0")
                 .select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")).where("times > 0"))
        each = times.select("doc_id", F.explode(F.sequence(F.lit(1), "times"))).select("doc_id")
        return rows.join(each, "doc_id").select(rows.columns)

    return on_unique_ids(docs, copies)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document in the mix."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written before the next begins."""
    docs = read_table(spark, root, "documents")
    batch_rows = spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_ROWS, batch_rows)
    return docs
