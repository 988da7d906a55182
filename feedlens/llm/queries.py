"""The corpus operators over whole tables, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.hamming_search import nearest_codes, sign_codes
from feedlens.llm.html_text import extract_text
from feedlens.llm.jaccard_join import near_duplicate_groups
from feedlens.llm.license_scan import scan_licenses
from feedlens.llm.mixing import mix_sources
from feedlens.llm.piece_codec import encode_documents
from feedlens.llm.projection_forest import nearest_vectors
from feedlens.llm.repeats import remove_repeats
from feedlens.llm.simhash import simhash_groups
from feedlens.llm.token_counts import count_tokens
from feedlens.llm.toxicity import learn_lexicon, score_toxicity
from feedlens.sources.tables import read_table

# Documents above this many tokens don't fit one training sequence.
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    return encode_documents(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learnt from four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    lexicon = learn_lexicon(docs.join(labels, "doc_id"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix at the target weights takes."""
    return mix_sources(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence."""
    counts = count_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are cut."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles are four fifths the same."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar vectors to every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    return scan_licenses(read_table(spark, root, "documents"))


def nearest_sign_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes to every hundredth vector's."""
    codes = sign_codes(read_table(spark, root, "embeddings"))
    return nearest_codes(codes, codes.where("vec_id % 100 = 0"), k=10)


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
