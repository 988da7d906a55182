"""Serialise records into the formats producers send.

* Topic messages: ``{"records": [{"value": <record>}]}``, one record each.
* Stream messages: ``{"StreamName": ..., "Data": <record>, "PartitionKey": ...}``.

NULL fields are written as explicit JSON nulls, as producers do. The record
key becomes the stream partition key, so load spreads over shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def to_topic_records(df: DataFrame, topic: str, fields: Sequence[str]) -> DataFrame:
    """One topic message per row: columns ``topic`` and ``value`` (JSON text)."""
    record = F.struct(*[F.col(f) for f in fields])
    message = F.struct(F.array(F.struct(record.alias("value"))).alias("records"))
    return df.select(F.lit(topic).alias("topic"), F.to_json(message, _KEEP_NULLS).alias("value"))


def to_keyed_records(df: DataFrame, stream: str, fields: Sequence[str],
                     key: str = "ind") -> DataFrame:
    """One stream message per row: ``partition_key`` (the key as text) and ``value``."""
    record = F.struct(*[F.col(f) for f in fields])
    partition_key = F.col(key).cast("string")
    message = F.struct(F.lit(stream).alias("StreamName"), record.alias("Data"),
                       partition_key.alias("PartitionKey"))
    return df.select(partition_key.alias("partition_key"),
                     F.to_json(message, _KEEP_NULLS).alias("value"))
