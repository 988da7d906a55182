"""Streaming ingestion, restart, per-record state and live reports on small streams.

Stream rows are written by the tests as Parquet files, one micro-batch each.
"""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from feedlens.operators.cleaning import clean_posts, record_columns
from feedlens.schemas import (
    CLEAN_GEO_SCHEMA,
    CLEAN_POST_SCHEMA,
    RAW_POST_SCHEMA,
    STREAM_RECORD_SCHEMA,
)
from feedlens.streaming import stateful
from feedlens.streaming.alerts import incomplete_posts
from feedlens.streaming.decode import decode_payload
from feedlens.streaming.ingest import read_record_stream, rows_of, run_until_done, start_ingest

NOW = {"availableNow": True}
T0 = dt.datetime(2024, 5, 6, 0, 0, 0)


def post_payload(index, category="art", downloaded=1, follower="10"):
    rec = {"index": index, "unique_id": f"u{index}", "title": "t", "description": "d",
           "poster_name": "p", "follower_count": follower, "tag_list": "a", "is_image_or_video":
           "image", "image_src": None, "downloaded": downloaded, "save_location":
           "Local save in /data/x", "category": category}
    return json.dumps(rec).encode()


def geo_payload(ind, country="A"):
    return json.dumps({"ind": ind, "timestamp": "2020-01-01 00:00:00", "latitude": 1.0,
                       "longitude": 2.0, "country": country}).encode()


class StreamFiles:
    """A folder of stream-row files, appended one micro-batch at a time."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="feedlens-stream-")
        self.src = f"{self.root}/source"
        self.seq = 0

    def add(self, rows):
        out = []
        for stream, payload, minutes in rows:
            self.seq += 1
            out.append((self.seq, stream, "shard-0", "k", T0 + dt.timedelta(minutes=minutes),
                        bytearray(payload)))
        self.spark.createDataFrame(out, STREAM_RECORD_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.src)

    def stream(self):
        return read_record_stream(self.spark, self.src, max_files_per_trigger=1)


def _ingest(spark, files, entity, name):
    q = start_ingest(files.stream(), entity, f"{files.root}/{name}", f"{files.root}/{name}-ck",
                     trigger=NOW)
    run_until_done([q])
    schema = CLEAN_POST_SCHEMA if entity == "posts" else CLEAN_GEO_SCHEMA
    return spark.read.schema(schema).parquet(f"{files.root}/{name}")


def test_stream_and_batch_cleaning_agree_across_micro_batches(spark):
    files = StreamFiles(spark)
    batches = [
        [("socialfeed-pin", post_payload(1), 0), ("socialfeed-pin", post_payload(2), 1)],
        [("socialfeed-pin", post_payload(1), 5), ("socialfeed-pin", post_payload(1, downloaded=0), 6),
         ("socialfeed-pin", b'{"index": 3, "title', 7)],
        [("socialfeed-pin", post_payload(2), 90), ("socialfeed-pin", b'{"index": 4, "ti', 91),
         ("socialfeed-geo", geo_payload(1), 92)],
    ]
    for b in batches:
        files.add(b)
    table = _ingest(spark, files, "posts", "posts")
    raw = spark.read.parquet(files.src).where(F.col("stream_name") == "socialfeed-pin")
    expected = clean_posts(decode_payload(raw, "posts"))
    assert sorted(map(repr, table.collect())) == sorted(map(repr, expected.collect()))
    # 1 (twice: differs only in downloaded), 2, and one all-NULL record for both
    # truncated payloads.
    assert table.count() == 4


def test_restart_resumes_without_loss_or_repeat(spark):
    files = StreamFiles(spark)
    files.add([("socialfeed-pin", post_payload(k), i) for i, k in enumerate([1, 1, 2])])
    first = _ingest(spark, files, "posts", "t").select("ind").collect()
    assert sorted(r.ind for r in first) == [1, 2]
    files.add([("socialfeed-pin", post_payload(k), 10 + i) for i, k in enumerate([2, 3])])
    second = _ingest(spark, files, "posts", "t").select("ind").collect()
    assert sorted(r.ind for r in second) == [1, 2, 3]
    third = _ingest(spark, files, "posts", "t").select("ind").collect()
    assert sorted(r.ind for r in third) == [1, 2, 3]


def _decoded(files):
    rows = rows_of(files.stream(), "posts")
    return decode_payload(rows, "posts", keep=("sequence_number", "approximate_arrival_timestamp"))


def _run_to_table(df, path):
    q = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", path + "-ck").trigger(**NOW).start())
    run_until_done([q])


def test_dedup_within_delay_matches_the_rule(spark):
    files = StreamFiles(spark)
    # Copies of record 1 at 0, 30, 70, 150, 155 and 400 minutes; record 2 once.
    arrivals = [(1, 0), (2, 10), (1, 30), (1, 70), (1, 150), (1, 155), (1, 400)]
    for i in range(0, len(arrivals), 2):
        files.add([("socialfeed-pin", post_payload(k), m) for k, m in arrivals[i:i + 2]])
    kept = stateful.dedup_within_delay(_decoded(files), record_columns("posts"),
                                       "approximate_arrival_timestamp", "sequence_number", 3600,
                                       out_cols=("index",))
    _run_to_table(kept.select("sequence_number", "index", "approximate_arrival_timestamp"),
                  f"{files.root}/kept")
    got = sorted(spark.read.parquet(f"{files.root}/kept").select("sequence_number")
                 .toPandas()["sequence_number"])
    # Brute force: keep a copy when it is more than 60 minutes after the last kept one.
    last, expected = {}, []
    for seq, (k, m) in enumerate(arrivals, start=1):
        if k not in last or m - last[k] > 60:
            expected.append(seq)
            last[k] = m
    assert got == expected


def test_dedup_keeps_first_copies_that_come_late(spark):
    files = StreamFiles(spark)
    for k, minute in [(1, 0), (2, 600), (3, 900), (4, 5), (4, 20)]:
        files.add([("socialfeed-pin", post_payload(k), minute)])
    # Made-up truncated payloads: all of them decode to one record without values.
    files.add([("socialfeed-pin", b'{"index": 9, "ti', 901)] * 500)
    kept = stateful.dedup_within_delay(_decoded(files), record_columns("posts"),
                                       "approximate_arrival_timestamp", "sequence_number", 3600,
                                       out_cols=("index",))
    _run_to_table(kept, f"{files.root}/kept")
    got = [r["index"] for r in spark.read.parquet(f"{files.root}/kept").collect()]
    assert sorted(got, key=repr) == [1, 2, 3, 4, None]


def test_raw_schema_is_not_changed_by_use():
    assert [f.name for f in RAW_POST_SCHEMA.fields][-1] == "category"


def test_quarantine_keeps_bad_payloads_out_of_the_cleaned_table(spark):
    from feedlens.streaming.ingest import start_quarantine

    files = StreamFiles(spark)
    # Made-up payloads: one valid, one truncated, one with text in the key field.
    files.add([("socialfeed-pin", post_payload(1), 0), ("socialfeed-pin", b'{"index": 2, "ti', 1),
               ("socialfeed-pin", b'{"index": "ind-3", "category": "x"}', 2)])
    q1 = start_quarantine(files.stream(), f"{files.root}/quarantine", f"{files.root}/qck",
                          trigger=NOW)
    q2 = start_ingest(files.stream(), "posts", f"{files.root}/clean", f"{files.root}/cck",
                      trigger=NOW, exclude_invalid=True)
    run_until_done([q1, q2])
    bad = {r.sequence_number: r.reason for r in spark.read.parquet(f"{files.root}/quarantine")
           .collect()}
    assert bad == {2: "malformed", 3: "bad_key"}
    clean = spark.read.schema(CLEAN_POST_SCHEMA).parquet(f"{files.root}/clean").collect()
    assert [r.ind for r in clean] == [1]


def user_payload(ind, age=30):
    return json.dumps({"ind": ind, "first_name": "Ann", "last_name": "Lee", "age": age,
                       "date_joined": "2016-01-01 00:00:00"}).encode()


def test_neighbouring_keys_share_a_state(spark):
    """One call for a range of keys, not for each key; what is kept of each stays apart."""
    files = StreamFiles(spark)
    for minute in (0, 30, 200):
        files.add([("socialfeed-pin", post_payload(k), minute) for k in range(2048)])
    decoded = _decoded(files)
    cols, time = record_columns("posts"), "approximate_arrival_timestamp"
    kept = stateful.dedup_within_delay(decoded, cols, time, "sequence_number", 3600, out_cols=("index",))
    firsts = stateful.first_arrivals(decoded, cols, time, out_cols=("category",))
    for frame, rows in ((kept, 2 * 2048), (firsts, 2048), (incomplete_posts(files.stream()), 2048)):
        home = tempfile.mkdtemp(prefix="feedlens-neighbours-")
        query = (frame.writeStream.format("parquet").option("path", f"{home}/out")
                 .option("checkpointLocation", f"{home}/checkpoint").trigger(**NOW).start())
        run_until_done([query])
        assert spark.read.parquet(f"{home}/out").count() == rows
        assert max(state["numRowsTotal"] for p in query.recentProgress for state in p["stateOperators"]) == 2
