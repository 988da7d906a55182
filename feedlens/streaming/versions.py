"""Every version of the streamed records, with the period in which each held.

A stream adds the versions that each micro-batch brings to a log; a micro-batch
that is run again replaces its own part of it. From the log, a table with one row
for each version is written: its cleaned columns, the stream row that first brought
it, and its period. Since a version's place follows from arrival times alone,
neither the order of processing nor the split into micro-batches matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.hashing import row_digest
from feedlens.operators.cleaning import CLEAN_EXPRESSIONS
from feedlens.plans.batch import CLEAN_SCHEMAS
from feedlens.session import path_exists
from feedlens.streaming.decode import decode_payload
from feedlens.streaming.ingest import rows_of
from feedlens.streaming.live import committed_versions, read_latest, version_path, write_version

_FIRST = [T.StructField("sequence_number", T.LongType()), T.StructField("valid_from", T.TimestampType())]


def log_schema(entity: str) -> T.StructType:
    return T.StructType([*CLEAN_SCHEMAS[entity].fields, *_FIRST, T.StructField("digest", T.StringType())])


def history_schema(entity: str) -> T.StructType:
    return T.StructType([*CLEAN_SCHEMAS[entity].fields, *_FIRST, T.StructField("valid_to", T.TimestampType())])


def _first_arrivals(versions: DataFrame, entity: str) -> DataFrame:
    """One row for each version of a key, with the stream row that brought it first."""
    columns = [name for name in CLEAN_SCHEMAS[entity].names if name != "ind"]
    first = F.min(F.struct("valid_from", "sequence_number")).alias("first")
    return (versions.groupBy("ind", "digest").agg(first, *[F.any_value(c).alias(c) for c in columns])
            .select(*CLEAN_SCHEMAS[entity].names, "first.sequence_number", "first.valid_from", "digest"))


def start_version_log(rows: DataFrame, entity: str, home: str, trigger: dict | None = None) -> StreamingQuery:
    """Start adding the versions of ``entity`` in stream rows to the log under ``home``.

    home also holds the checkpoint, from which a later run goes on. Rows without a
    readable key are left out.
    """
    cleaned = {name: expression for name, (expression, _) in CLEAN_EXPRESSIONS[entity]().items()}
    records = (decode_payload(rows_of(rows, entity), entity, keep=("sequence_number", "approximate_arrival_timestamp"))
               .select("sequence_number", F.col("approximate_arrival_timestamp").alias("valid_from"),
                       *[expression.alias(name) for name, expression in cleaned.items()])
               .where(F.col("ind").isNotNull()))
    records = records.withColumn("digest", row_digest(CLEAN_SCHEMAS[entity]))

    def add(batch: DataFrame, batch_id: int) -> None:
        write_version(_first_arrivals(batch, entity), f"{home}/log", batch_id)

    writer = records.writeStream.option("checkpointLocation", f"{home}/checkpoint").foreachBatch(add)
    return (writer.trigger(**trigger) if trigger else writer).start()


def write_periods(spark: SparkSession, entity: str, home: str) -> DataFrame:
    """Write the table of versions and periods from the log, and return it.

    Each table stands for the log up to its newest micro-batch. It is written once;
    readers keep the one before until it is complete.
    """
    batches = committed_versions(spark, f"{home}/log")
    if batches and not path_exists(spark, f"{version_path(f'{home}/history', batches[-1])}/_SUCCESS"):
        log = spark.read.schema(log_schema(entity)).parquet(*[version_path(f"{home}/log", b) for b in batches])
        in_order = Window.partitionBy("ind").orderBy("valid_from", "sequence_number")
        periods = _first_arrivals(log, entity).withColumn("valid_to", F.lead("valid_from").over(in_order))
        write_version(periods.drop("digest"), f"{home}/history", batches[-1])
    return read_history(spark, entity, home)


def read_history(spark: SparkSession, entity: str, home: str) -> DataFrame:
    """The newest table of versions: cleaned columns, sequence_number, valid_from and valid_to (NULL: still valid)."""
    return read_latest(spark, f"{home}/history", history_schema(entity))


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The cleaned records that were valid at ``moment``, at most one for each key."""
    at = F.lit(moment)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .drop("sequence_number", "valid_from", "valid_to"))
