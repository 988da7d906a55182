"""Landed topics: bare records as JSON lines under ``topics/<topic>/partition=<n>/``.

Producers post messages ``{"records": [{"value": <record>}, ...]}`` to a
topic proxy; landing unwraps them and writes each record as one JSON line
in its topic's folder, under the topic partition it was assigned. Readers
take every partition with an explicit schema and drop the partition column
that folder discovery adds, since it is not part of a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.schemas import RAW_KEY, TOPIC_NAMES

PARTITION_COLUMN = "partition"
_BODY_SCHEMA = T.StructType([
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("value", T.StringType())]))),
])


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topics/{topic}"


def read_topic(spark: SparkSession, root: str, topic: str,
               schema: T.StructType | None = None) -> DataFrame:
    """All landed records of ``topic`` from every partition, repeats kept.

    With ``schema`` the JSON is read against it (no inference pass); fields
    that do not fit become NULL. The landing partition is dropped.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [
            T.StructField(PARTITION_COLUMN, T.IntegerType())]))
    df = reader.json(topic_path(root, topic))
    return df.drop(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else df


def unwrap_messages(messages: DataFrame) -> DataFrame:
    """One row per record in each message body: topic, request_id, record_index, ind, record.

    ``record`` is the record object as JSON text (fields and values as sent,
    NULL fields as explicit null); ``ind`` is the record's key field. A body
    that is not valid JSON yields no row.
    """
    body = F.from_json("body", _BODY_SCHEMA)
    exploded = messages.select("topic", "request_id",
                               F.posexplode(body.getField("records")).alias("pos", "element"))
    record = F.col("element.value")
    key = None
    for entity, topic in TOPIC_NAMES.items():
        path = f"$.{RAW_KEY[entity]}"
        expr = F.get_json_object(record, path)
        cond = F.col("topic") == topic
        key = F.when(cond, expr) if key is None else key.when(cond, expr)
    return exploded.select(
        "topic", "request_id", F.col("pos").cast("int").alias("record_index"),
        key.try_cast("long").alias("ind"), record.alias("record"))


def land_records(records: DataFrame, root: str, partitions: int = 1, topics=None) -> None:
    """Append unwrapped records as JSON lines under ``<root>/topics/<topic>/partition=<n>/``.

    The topic partition is a hash of the record key, so one key always lands
    in the same partition. Each topic is written by its own job with the
    topic filter pushed into the scan; without ``topics``, all that the records
    name are landed.
    """
    if topics is None:
        topics = sorted(r["topic"] for r in records.select("topic").distinct().collect() if r["topic"])
    part = F.pmod(F.xxhash64("ind"), F.lit(partitions)).cast("int")
    for topic in topics:
        (records.where(F.col("topic") == topic)
         .select(part.alias(PARTITION_COLUMN), "record")
         .write.mode("append").partitionBy(PARTITION_COLUMN)
         .text(topic_path(root, topic)))
