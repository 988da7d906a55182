"""Delivery checks over consumed stream rows and producer messages.

Repeats are found by grouping on a SHA-256 digest of the payload (equal
digests mean byte-identical payloads), so the shuffle carries 32 bytes per
row instead of the message, and partial aggregation combines a payload
redelivered very often map-side instead of collecting it into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.schemas import RAW_SCHEMAS, STREAM_NAMES
from feedlens.streaming.decode import (
    drop_json_types,
    payload_problem,
    payload_text,
    with_json_types,
)


def _digest(col: str):
    return F.unhex(F.sha2(F.col(col), 256)).alias("_payload_digest")


def stream_redeliveries(rows: DataFrame) -> DataFrame:
    """Payloads delivered two or more times on a stream, and how late."""
    t = F.col("approximate_arrival_timestamp")
    groups = rows.groupBy("stream_name", _digest("data")).agg(
        F.min("sequence_number").alias("first_sequence_number"),
        F.count(F.lit(1)).alias("copies"),
        F.min(t).alias("first_arrival"),
        F.max(t).alias("last_arrival"))
    delay = F.floor((F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / 1_000_000)
    return groups.where(F.col("copies") >= 2).select(
        "stream_name", "first_sequence_number", "copies", "first_arrival", "last_arrival",
        delay.cast("long").alias("max_delay_seconds"))


def stream_arrival_lag(rows: DataFrame) -> DataFrame:
    """Rows, new payloads and repeated payloads per stream and arrival hour.

    A payload's first row (smallest sequence number) is new; every other row
    is a repeat. New payloads are counted in the hour of their first row,
    found with ``min`` over (sequence, hour) per payload, so no window or
    join back to the rows is needed.
    """
    hour = F.date_trunc("hour", "approximate_arrival_timestamp")
    all_rows = rows.groupBy("stream_name", hour.alias("arrival_hour")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    firsts = (rows.groupBy("stream_name", _digest("data"))
              .agg(F.min(F.struct("sequence_number", hour.alias("hour"))).alias("first"))
              .groupBy("stream_name", F.col("first.hour").alias("arrival_hour"))
              .agg(F.count(F.lit(1)).alias("new_payloads")))
    return (all_rows.join(firsts, ["stream_name", "arrival_hour"], "left")
            .select("stream_name", "arrival_hour", "rows",
                    F.coalesce("new_payloads", F.lit(0)).cast("long").alias("new_payloads"),
                    (F.col("rows") - F.coalesce("new_payloads", F.lit(0)))
                    .cast("long").alias("repeat_rows")))


def topic_message_resends(messages: DataFrame) -> DataFrame:
    """Producer messages sent two or more times with identical bodies."""
    groups = messages.groupBy("topic", _digest("body")).agg(
        F.min("request_id").alias("first_request_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"))
    return groups.where(F.col("copies") >= 2).select(
        "topic", "first_request_id", "copies", "first_sent_at", "last_sent_at")


def classify_stream_rows(rows: DataFrame) -> DataFrame:
    """Each stream row with its problem ('malformed', 'bad_key', 'bad_field' or NULL).

    The rule depends on the stream's record schema; one CASE over the known
    stream names keeps it a single projection.
    """
    text = payload_text("data")
    typed = with_json_types(rows, F.col("data").cast("string"), STREAM_NAMES.keys())
    problem = None
    for entity, name in STREAM_NAMES.items():
        cond = F.col("stream_name") == name
        rule = payload_problem(entity)
        problem = F.when(cond, rule) if problem is None else problem.when(cond, rule)
    return drop_json_types(typed.withColumn("reason", problem).withColumn("data_text", text))


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """Stream rows whose payload cannot be loaded as a valid record, with the reason."""
    return (classify_stream_rows(rows.where(F.col("stream_name").isin(*STREAM_NAMES.values())))
            .where(F.col("reason").isNotNull())
            .select("sequence_number", "stream_name", "reason", "data_text"))


def stream_payload_validation(rows: DataFrame) -> DataFrame:
    """Per stream: rows per outcome and distinct valid decoded records.

    Decoded records are compared through a canonical JSON form of the typed
    record (one per stream schema), so payloads that differ only in key
    order or spacing count once. One aggregation pass covers everything.
    """
    classified = classify_stream_rows(rows)
    canon = None
    for entity, name in STREAM_NAMES.items():
        form = F.to_json(F.from_json(F.col("data").cast("string"), RAW_SCHEMAS[entity]))
        cond = F.col("stream_name") == name
        canon = F.when(cond, form) if canon is None else canon.when(cond, form)
    outcome = F.coalesce("reason", F.lit("valid"))
    return classified.groupBy("stream_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(outcome == k, 1)).alias(k)
          for k in ("valid", "malformed", "bad_key", "bad_field")],
        F.count_distinct(F.when(F.col("reason").isNull(), F.unhex(F.sha2(canon, 256))))
        .alias("distinct_valid_records"))
