"""Token counts of documents without materialising token ids.

Tokenizers that discard white space never join pieces across it, so a text's
tokens are the tokens of its white-space-separated chunks. Each distinct chunk
of the corpus is therefore split into pieces once; a document's count is the
sum of its chunks' piece counts times their frequencies in it.

Chunk frequencies follow a long tail: a few frequent chunks make up most of
the (document, chunk) pairs. The most frequent ones, a table of bounded size,
are looked up inside the tasks; all others are joined by a shuffle.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import on_unique_ids, stored

# str.split() also splits at these separators, which tokenizers keep as text.
_KEPT_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def chunks_of(text: str, added: tuple[str, ...] = ()) -> list[str]:
    """White-space-separated chunks; those of ASCII texts are lower-cased, as the tokenizer does.

    added: the tokenizer's added tokens in lower case. It looks for these before
    it lower-cases, so chunks that hold one in any case stay as they are.
    """
    lower = text.lower() if text.isascii() else text
    raw = lower is not text and any(token in lower for token in added)
    if not raw:
        text = lower
    if any(c in text for c in _KEPT_SEPARATORS):
        chunks = [c for c in _WHITE_SPACE.split(text) if c]
    else:
        chunks = text.split()
    if raw:
        return [c if any(token in c.lower() for token in added) else c.lower() for c in chunks]
    return chunks


def check_tokenizer(definition: dict) -> None:
    """Raise unless texts can be counted chunk by chunk with this tokenizer.

    It has to lower-case, to drop white space before splitting into pieces, and
    to have no added token that reaches over white space.
    """
    normalizer = definition.get("normalizer") or {}
    splitter = definition.get("pre_tokenizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    splits = [s for s in splitter.get("pretokenizers", [splitter]) if s.get("type") == "Split"]
    lower = any(s.get("type") == "Lowercase" for s in steps)
    dropped = any(s.get("behavior") == "Removed" and s.get("invert")
                  and r"[^\s" in s["pattern"].get("Regex", "") for s in splits)
    whole = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].split() != [t["content"]])
                for t in definition.get("added_tokens", []))
    if not (lower and dropped and whole):
        raise ValueError("this tokenizer's tokens can reach over white space")


def count_tokens(docs: DataFrame, tokenizer_file: str, frequent: int = 100_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every document of ``docs``.

    docs: columns doc_id and text; others are ignored. Rows that repeat a doc_id or
    have none are counted on their own.
    tokenizer_file: a ``tokenizers`` JSON file that the Spark driver can read.
    frequent: the most chunks whose counts are looked up inside the tasks.

    NULL, empty and white-space-only texts have 0 tokens; an empty table gives
    an empty result. Special tokens written in a text count as one token each.
    """
    return on_unique_ids(docs.select("doc_id", "text"), lambda texts: _count(texts, tokenizer_file, frequent))


def _count(texts: DataFrame, tokenizer_file: str, frequent: int) -> DataFrame:
    spark = texts.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    check_tokenizer(json.loads(definition))
    added = tuple(t["content"].lower() for t in json.loads(definition).get("added_tokens", []))
    shared = spark.sparkContext.broadcast(definition)

    def distinct_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch["text"]:
                if text:
                    seen.update(set(chunks_of(text, added)))
            yield pd.DataFrame({"chunk": list(seen.keys()), "n": list(seen.values())})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(list(batch["chunk"]), add_special_tokens=False)
            yield batch.assign(n_pieces=[len(e) for e in encoded])

    counted = stored(
        texts.select("text").mapInPandas(distinct_chunks, "chunk string, n long")
        .groupBy("chunk").agg(F.sum("n").alias("n"))
        .mapInPandas(pieces, "chunk string, n long, n_pieces long"), "chunk-pieces")
    top = counted.where(F.length("chunk") <= 64).orderBy(F.desc("n"), "chunk").limit(frequent)
    known = spark.sparkContext.broadcast(
        {r["chunk"]: r["n_pieces"] for r in top.select("chunk", "n_pieces").toLocalIterator()})

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row with what the known chunks add up to, and one for each other chunk."""
        lookup = known.value
        for batch in batches:
            ids, chunks, times, sums, sizes = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                total, rare = 0, []
                for chunk, n in Counter(chunks_of(text, added)).items():
                    count = lookup.get(chunk)
                    if count is None:
                        rare.append((chunk, n))
                    else:
                        total += count * n
                # A separator stands before the id, so this key equals no chunk.
                ids.append(doc_id)
                chunks.append(f" {doc_id}")
                times.append(0)
                sums.append(total)
                sizes.append(len(text.encode()))
                for chunk, n in rare:
                    ids.append(doc_id)
                    chunks.append(chunk)
                    times.append(n)
                    sums.append(0)
                    sizes.append(0)
            yield pd.DataFrame({"doc_id": ids, "chunk": chunks, "times": times,
                                "known": sums, "n_bytes": sizes})

    rows = texts.mapInPandas(
        frequencies, "doc_id long, chunk string, times long, known long, n_bytes long")
    return (rows.join(counted.select("chunk", "n_pieces"), "chunk", "left")
            .groupBy("doc_id")
            .agg(F.sum("n_bytes").alias("n_bytes"),
                 F.sum(F.col("known") + F.col("times") * F.coalesce("n_pieces", F.lit(0)))
                 .alias("n_tokens")))
