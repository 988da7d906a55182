"""Payload validation and the source/sink round trips, on rows built here."""

import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.plans.delivery import classify_stream_rows, stream_payload_validation
from feedlens.schemas import RAW_GEO_SCHEMA, RAW_POST_SCHEMA, RAW_USER_SCHEMA
from feedlens.sources.delimited import read_csv, write_csv
from feedlens.sources.encoding import to_keyed_records, to_topic_records
from feedlens.sources.topics import land_records, read_topic, unwrap_messages
from feedlens.streaming.decode import decode_payload

STREAM_ROW = "sequence_number long, stream_name string, data binary"


def _rows(spark, payloads):
    return spark.createDataFrame(
        [(i, name, bytearray(text)) for i, (name, text) in enumerate(payloads)], STREAM_ROW)


def test_payload_reasons(spark):
    # Payloads made up for the test: valid, truncated, wrong key types, wrong field types.
    payloads = [
        ("socialfeed-geo", b'{"ind": 1, "timestamp": "2020-01-01 00:00:00", "latitude": 1.5, '
                           b'"longitude": 3, "country": "X"}'),
        ("socialfeed-geo", b'{"ind": 2, "timestamp": "2020-01-0'),
        ("socialfeed-geo", b'[1, 2]'),
        ("socialfeed-geo", b'{"ind": "ind-3", "country": "X"}'),
        ("socialfeed-geo", b'{"ind": 4.0, "country": "X"}'),
        ("socialfeed-geo", b'{"country": "X"}'),
        ("socialfeed-geo", b'{"ind": 5, "latitude": "north"}'),
        ("socialfeed-user", b'{"ind": 6, "age": 30.5}'),
        ("socialfeed-user", b'{"ind": 7, "age": null, "first_name": 12}'),
        ("socialfeed-pin", b'{"index": 8, "title": {"a": 1}}'),
        ("socialfeed-pin", b'{"index": 9, "title": "caf\xc3\xa9 \xf0\x9f\x98\x80"}'),
        ("socialfeed-pin", b'\xff\xfe not json'),
    ]
    got = {r.sequence_number: r.reason for r in classify_stream_rows(_rows(spark, payloads))
           .collect()}
    assert [got[i] for i in range(len(payloads))] == [
        None, "malformed", "malformed", "bad_key", "bad_key", "bad_key", "bad_field",
        "bad_field", None, "bad_field", None, "malformed"]
    summary = {r.stream_name: r for r in stream_payload_validation(_rows(spark, payloads))
               .collect()}
    geo = summary["socialfeed-geo"]
    assert (geo.total_rows, geo.valid, geo.malformed, geo.bad_key, geo.bad_field) == (7, 1, 2, 3, 1)


def test_payloads_are_parsed_once_for_their_reasons(spark):
    # Made-up payloads: one valid, one truncated; and rows without a payload or a stream.
    rows = _rows(spark, [("socialfeed-geo", b'{"ind": 1}'), ("socialfeed-geo", b'{"ind": 2, "coun')]).union(
        spark.createDataFrame([(2, "socialfeed-geo", None), (3, None, bytearray(b'{"ind": 3}'))], STREAM_ROW))
    for wanted, numbers in ((F.col("reason").isNotNull(), [1, 2]), (F.col("reason").isNull(), [0, 3])):
        found = classify_stream_rows(rows.localCheckpoint()).where(wanted)
        assert found._jdf.queryExecution().executedPlan().toString().count("parseJson(") == 1
        assert sorted(r.sequence_number for r in found.collect()) == numbers


def test_decoding_is_permissive(spark):
    # Made-up payloads: one with a mistyped field, one not JSON at all.
    rows = _rows(spark, [("socialfeed-geo", b'{"ind": 5, "latitude": "north", "country": "X"}'),
                         ("socialfeed-geo", b'{"ind": 6, "count')])
    out = {r.sequence_number: r for r in
           decode_payload(rows, "geo", keep=("sequence_number",)).collect()}
    assert (out[0].ind, out[0].latitude, out[0].country) == (5, None, "X")
    assert all(out[1][c] is None for c in ("ind", "timestamp", "latitude", "longitude", "country"))


def test_topic_message_round_trip(spark):
    # Made-up record with quotes, emoji, a newline, accents and NULL fields.
    row = (1, "u-1", 'say "hi" \U0001F600\nnext', None, "José", "2k", None, "image", None, 0,
           "Local save in /data/a", "a")
    df = spark.createDataFrame([row, row], RAW_POST_SCHEMA)
    msgs = to_topic_records(df, "socialfeed.pin", [f.name for f in RAW_POST_SCHEMA.fields])
    values = [r.value for r in msgs.collect()]
    assert len(values) == 2
    parsed = json.loads(values[0])["records"][0]["value"]
    assert parsed == dict(zip([f.name for f in RAW_POST_SCHEMA.fields], row))
    assert "description" in parsed and parsed["description"] is None


def test_keyed_messages_carry_key_and_exact_doubles(spark):
    rows = [(11, "2020-01-01 00:00:00", 0.1 + 0.2, -173.29312345678901, "X"),
            (None, None, None, None, None)]
    df = spark.createDataFrame(rows, RAW_GEO_SCHEMA)
    out = to_keyed_records(df, "socialfeed-geo", [f.name for f in RAW_GEO_SCHEMA.fields]).collect()
    first = json.loads(out[0].value)
    assert out[0].partition_key == "11" and first["PartitionKey"] == "11"
    assert first["Data"]["latitude"] == 0.1 + 0.2
    assert first["Data"]["longitude"] == -173.29312345678901
    assert out[1].partition_key is None and json.loads(out[1].value)["Data"]["ind"] is None


def test_land_and_read_topic_round_trip(spark):
    landing = tempfile.mkdtemp(prefix="feedlens-landing-")
    rec = {"ind": 3, "timestamp": "2020-01-01 00:00:00", "latitude": None, "longitude": 2.5,
           "country": "Curaçao"}
    # Made-up producer messages: a valid one, a resend, and a body that is not JSON.
    body = json.dumps({"records": [{"value": rec}]})
    messages = spark.createDataFrame(
        [(1, "socialfeed.geo", body), (2, "socialfeed.geo", body), (3, "socialfeed.geo", "{oops")],
        "request_id long, topic string, body string")
    records = unwrap_messages(messages)
    assert [(r.request_id, r.record_index, r.ind) for r in records.orderBy("request_id").collect()] \
        == [(1, 0, 3), (2, 0, 3)]
    land_records(records, landing, partitions=2)
    back = read_topic(spark, landing, "socialfeed.geo", RAW_GEO_SCHEMA)
    assert back.columns == [f.name for f in RAW_GEO_SCHEMA.fields]
    assert [tuple(r) for r in back.collect()] == [tuple(rec.values())] * 2


def test_csv_round_trip_keeps_null_and_empty(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="feedlens-csv-"), "users")
    rows = [(1, "Zoë", "O'Neil-Smith", 20, "2015-01-01 00:00:00"), (2, "", None, None, "x, y")]
    write_csv(spark.createDataFrame(rows, RAW_USER_SCHEMA), folder)
    back = read_csv(spark, folder)
    assert back.columns == ["ind", "first_name", "last_name", "age", "date_joined"]
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("1", "Zoë", "O'Neil-Smith", "20", "2015-01-01 00:00:00"),
                   ("2", "", None, None, "x, y")]


def test_landed_topic_drops_partition_column(spark):
    landing = tempfile.mkdtemp(prefix="feedlens-topic-")
    df = spark.createDataFrame([(1, "u", None, None, None, None, None, None, None, 1, None, None, 0),
                                (1, "u", None, None, None, None, None, None, None, 1, None, None, 1)],
                               T.StructType(RAW_POST_SCHEMA.fields
                                            + [T.StructField("partition", T.IntegerType())]))
    df.write.partitionBy("partition").json(f"{landing}/topics/socialfeed.pin")
    back = read_topic(spark, landing, "socialfeed.pin", RAW_POST_SCHEMA)
    assert "partition" not in back.columns and back.count() == 2
    assert back.dropDuplicates().count() == 1
    assert back.where(F.col("index") == 1).count() == 2
