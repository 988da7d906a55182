"""Erasing everything that is held under the keys of under-age uploaders.

Erased keys are remembered in a registry, so records that arrive again later are
erased by the next run, even where no user record tells the age any more.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import AGE_BANDS, LANDED_TABLES, POSTS, RAW_KEY, STREAM_NAMES, TOPIC_NAMES, USERS
from feedlens.session import path_exists
from feedlens.sources.tables import stored

ADULT_AGE = AGE_BANDS[0][1]
STREAMED, MESSAGES = "stream_records", "topic_messages"
# The fields of a record that tell its key and its uploader's age.
_RECORD = "struct<index: bigint, ind: bigint, age: bigint>"


def _held(records: Column, name: Column, names: Mapping[str, str]) -> Column:
    """Key and age of each of an array of records, which belong to the stream or topic ``name``."""
    return F.transform(records, lambda r: F.struct(
        F.when(name == names[POSTS], r[RAW_KEY[POSTS]]).when(name.isin(*names.values()), r["ind"]).alias("ind"),
        F.when(name == names[USERS], r["age"]).alias("age")))


def with_holdings(table: DataFrame, name: str) -> DataFrame:
    """``table`` with a column ``held``: an array of (ind, age), one for each record that a row holds.

    name: one of the landed tables, ``stream_records`` or ``topic_messages``. A key that
    can't be read is NULL, as is ``held`` if a message can't be.
    """
    if name == STREAMED:
        record = F.from_json(F.col("data").cast("string"), _RECORD)
        return table.withColumn("held", _held(F.array(record), F.col("stream_name"), STREAM_NAMES))
    if name == MESSAGES:
        body = F.from_json("body", f"struct<records: array<struct<value: {_RECORD}>>>")
        return table.withColumn("held", _held(body["records"]["value"], F.col("topic"), TOPIC_NAMES))
    key = RAW_KEY[next(entity for entity, landed in LANDED_TABLES.items() if landed == name)]
    age = F.col("age") if name == LANDED_TABLES[USERS] else F.lit(None).cast("long")
    return table.withColumn("held", F.array(F.struct(F.col(key).alias("ind"), age.alias("age"))))


def known_keys(spark: SparkSession, registry: str) -> DataFrame:
    """(ind): all keys erased so far."""
    if not path_exists(spark, registry):
        return spark.createDataFrame([], "ind long")
    return spark.read.schema("ind long").parquet(registry).distinct()


def erase_underage(tables: Mapping[str, DataFrame], target: str, registry: str, adult_age: int = ADULT_AGE) -> DataFrame:
    """Write ``tables`` without what is held about uploaders younger than ``adult_age``.

    tables: landed tables, ``stream_records`` and ``topic_messages`` by name, or some of
    them. One user record with a lower age suffices to erase its key everywhere; NULL
    ages don't count. A message goes whole if any of its records has such a key.

    target: a new folder. It gets a table for each of ``tables``, and ``review``
    (table_name, row as JSON) with the kept rows of which a key can't be read.
    registry: the folder of erased keys, kept between runs.

    Returns (table_name, ind, erased_rows): rows erased that hold the key, repeats included.
    """
    spark = next(iter(tables.values())).sparkSession
    holdings = {name: with_holdings(table, name) for name, table in tables.items()}
    young = reduce(DataFrame.union, [
        held.select(F.explode("held").alias("h")).select("h.*").where(F.col("age") < adult_age).select("ind")
        for name, held in holdings.items() if name in (LANDED_TABLES[USERS], STREAMED, MESSAGES)],
        spark.createDataFrame([], "ind long"))
    before = known_keys(spark, registry)
    new = young.where(F.col("ind").isNotNull()).distinct().join(before, "ind", "left_anti")
    # Remembered before anything is erased: a run that fails can then be repeated as a whole.
    new.write.mode("append").parquet(registry)
    keys = known_keys(spark, registry)

    logs, reviews = [], []
    for name, held in holdings.items():
        if name == MESSAGES:
            # A message holds several keys: its number is looked up by each of them.
            found = stored(held.select("request_id", F.explode(F.array_distinct("held.ind")).alias("ind"))
                           .join(keys, "ind"), "messages-to-erase")
            kept = held.join(found.select("request_id").distinct(), "request_id", "left_anti")
        else:
            single = held.withColumn("held_ind", held["held"][0]["ind"])
            found = single.select(F.col("held_ind").alias("ind")).join(keys, "ind")
            kept = single.join(keys.toDF("held_ind"), "held_ind", "left_anti")
        logs.append(found.groupBy("ind").agg(F.count("*").alias("erased_rows"))
                    .select(F.lit(name).alias("table_name"), "ind", "erased_rows"))
        columns = tables[name].columns
        kept.select(*columns).write.parquet(f"{target}/{name}")
        unread = F.coalesce(F.size("held") < 1, F.lit(True)) | F.exists("held", lambda h: h["ind"].isNull())
        reviews.append((kept if name == MESSAGES else held).where(unread).select(
            F.lit(name).alias("table_name"), F.to_json(F.struct(*columns)).alias("row")))
    reduce(DataFrame.union, reviews).write.parquet(f"{target}/review")
    return stored(reduce(DataFrame.union, logs), "erased-rows")
