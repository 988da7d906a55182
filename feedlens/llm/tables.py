"""Sizes and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.sources.tables import stored

__all__ = ["join_groups", "on_unique_ids", "stored", "text_or_empty", "with_likely_keys", "word_count"]

# Characters that separate words, as in the ASCII white space of most corpora.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their group, however large one group is.

    groups: one row for each value of ``key`` in ``rows``, with its number of rows
    in a column ``n``. Groups that hold over a thousandth of all rows, so fewer than
    a thousand, are sent to every task; only rows of smaller ones are shuffled. Both
    tables are read twice, so they should be stored.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.broadcast(groups.where(F.col("n") * 1000 > total).drop("n"))
    small = groups.where(F.col("n") * 1000 <= total).drop("n")
    return rows.join(large, key).unionByName(
        rows.join(large.select(key), key, "left_anti").join(small, key))


def on_unique_ids(docs: DataFrame, work: Callable[[DataFrame], DataFrame], ids: tuple[str, ...] = ("doc_id",)
                  ) -> DataFrame:
    """``work(docs)`` for work that needs a doc_id that is unique and never NULL.

    If some rows repeat a doc_id or have none, all are numbered first, by doc_id (NULL
    last) and text, and written with their numbers in place of it. So each row counts as
    a document of its own. The columns ``ids`` of the result are turned back.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return work(docs)
    number = "_" * (1 + max(map(len, docs.columns))) + "number"  # no column has this name
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), "text").withColumn(number, F.monotonically_increasing_id())
    numbered = stored(ordered, "numbered-documents")
    found = work(numbered.withColumn("doc_id", F.col(number)).drop(number))
    columns, given = found.columns, number + "s"
    for name in ids:
        found = (found.withColumnRenamed(name, number)
                 .join(numbered.select(number, F.col("doc_id").alias(given)), number, "left")
                 .withColumnRenamed(given, name).select(columns))
    return found


def with_likely_keys(rows: DataFrame, wanted: DataFrame, key: str, bits: int = 1 << 26) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``; none that is in it is left out.

    Makes a join of long rows with few wanted keys cheap: what it leaves out isn't
    shuffled. The keys' hashes become a bitmap of fixed size (8 MB for 2^26 bits), which
    every task gets, so beyond some ``bits`` keys it hardly leaves anything out. Keys
    aren't NULL; ``bits`` is a multiple of 32,768.
    """
    chunk = 8 * 4096  # bits of one aggregated bitmap
    names = ["_" * (1 + max(map(len, rows.columns))) + name for name in ("chunk", "bitmap")]  # no column has these
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    number, within = F.expr(f"place div {chunk}"), F.col("place") % chunk
    bitmaps = wanted.select(place.alias("place")).groupBy(number.alias(names[0])).agg(
        F.bitmap_construct_agg(within).alias(names[1]))
    bit = F.pmod(F.xxhash64(key), F.lit(chunk))  # bits is a multiple of chunk
    byte = F.conv(F.hex(F.substring(names[1], F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn(names[0], F.floor(place / chunk)).join(F.broadcast(bitmaps), names[0])
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns))
