"""Delivery checks on hand-built stream rows and producer messages."""

import datetime as dt

from feedlens.plans.delivery import stream_arrival_lag, stream_redeliveries, topic_message_resends
from feedlens.schemas import STREAM_RECORD_SCHEMA, TOPIC_MESSAGE_SCHEMA

T0 = dt.datetime(2024, 5, 6, 10, 0, 0)


def _rows(spark, rows):
    out = [(seq, stream, "s", "k", T0 + dt.timedelta(minutes=m), bytearray(payload))
           for seq, stream, m, payload in rows]
    return spark.createDataFrame(out, STREAM_RECORD_SCHEMA)


def test_redeliveries_are_per_stream_and_byte_exact(spark):
    # Made-up payloads: one sent three times, one differing only by a space,
    # and the same bytes on two different streams.
    rows = _rows(spark, [
        (1, "socialfeed-pin", 0, b'{"index": 1}'), (5, "socialfeed-pin", 90, b'{"index": 1}'),
        (9, "socialfeed-pin", 30, b'{"index": 1}'), (2, "socialfeed-pin", 1, b'{"index":  1}'),
        (3, "socialfeed-geo", 2, b'{"index": 1}'),
    ])
    got = [tuple(r) for r in stream_redeliveries(rows).collect()]
    assert got == [("socialfeed-pin", 1, 3, T0, T0 + dt.timedelta(minutes=90), 5400)]


def test_arrival_lag_counts_first_rows_as_new(spark):
    rows = _rows(spark, [
        (1, "socialfeed-pin", 0, b"a"), (2, "socialfeed-pin", 10, b"b"),
        (3, "socialfeed-pin", 70, b"a"), (4, "socialfeed-geo", 75, b"a"),
    ])
    got = sorted((r.stream_name, r.arrival_hour.hour, r.rows, r.new_payloads, r.repeat_rows)
                 for r in stream_arrival_lag(rows).collect())
    assert got == [("socialfeed-geo", 11, 1, 1, 0), ("socialfeed-pin", 10, 2, 2, 0),
                   ("socialfeed-pin", 11, 1, 0, 1)]


def test_resends_group_by_topic_and_identical_body(spark):
    msgs = spark.createDataFrame([
        (1, "socialfeed.pin", T0, "x"), (4, "socialfeed.pin", T0 + dt.timedelta(seconds=5), "x"),
        (2, "socialfeed.geo", T0, "x"), (3, "socialfeed.pin", T0, "x "),
    ], TOPIC_MESSAGE_SCHEMA)
    got = [tuple(r) for r in topic_message_resends(msgs).collect()]
    assert got == [("socialfeed.pin", 1, 2, T0, T0 + dt.timedelta(seconds=5))]
