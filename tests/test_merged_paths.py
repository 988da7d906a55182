"""Laws of the jobs that merge, restart and compare the landed and the streaming path."""

import datetime as dt

import pytest

from feedlens.schemas import ENTITIES, LANDED_TABLES, POSTS, STREAM_NAMES
from feedlens.sources.tables import read_landed, read_stream_records
from feedlens.streaming import alerts, jobs, unified
from feedlens.streaming.decode import decode_payload
from feedlens.streaming.ingest import read_record_stream, run_until_done, stream_rows
from tests.helpers import normalise


def refresh(spark, home, landed, rows, names):
    streams = {e: unified.read_landed_stream(spark, f"{landed}/{e}", e) for e in ENTITIES}
    reports = unified.unified_refresh(spark, streams, read_record_stream(spark, rows), str(home), names)
    return normalise(reports.collect()), {e: spark.table(names[e]).count() for e in ENTITIES}


@pytest.fixture
def landing(spark, sf0001, tmp_path):
    for entity in ENTITIES:
        read_landed(spark, sf0001, entity).drop("topic_partition").write.parquet(str(tmp_path / "landed" / entity))
    read_stream_records(spark, sf0001).write.parquet(str(tmp_path / "rows"))
    return tmp_path


def test_merge_adds_each_record_once_whichever_way_it_came(spark, landing):
    names = {e: f"merged_{e}" for e in ENTITIES}
    first = refresh(spark, landing / "home", landing / "landed", str(landing / "rows"), names)
    assert first[0]
    # Streamed posts now land as files too, and some landed ones turn up in the stream's place.
    rows = spark.read.parquet(str(landing / "rows")).where(f"stream_name = '{STREAM_NAMES[POSTS]}'")
    decode_payload(rows, POSTS).write.mode("append").parquet(str(landing / "landed" / POSTS))
    spark.sql("DROP TABLE merged_posts")  # as after a restart with a catalog in memory
    assert refresh(spark, landing / "home", landing / "landed", str(landing / "rows"), names) == first
    # The same records over files alone.
    other = {e: f"landed_only_{e}" for e in ENTITIES}
    for entity in ENTITIES:
        mine = spark.read.parquet(str(landing / "rows")).where(f"stream_name = '{STREAM_NAMES[entity]}'")
        decode_payload(mine, entity).write.mode("append").parquet(str(landing / "landed" / entity))
    spark.read.parquet(str(landing / "rows")).where("false").write.parquet(str(landing / "no-rows"))
    assert refresh(spark, landing / "files", landing / "landed", str(landing / "no-rows"), other) == first


def test_rows_of_another_broker_are_mapped(spark, sf0001):
    rows = read_stream_records(spark, sf0001)
    theirs = rows.selectExpr("cast(sequence_number AS string) AS seq", "stream_name AS stream", "data AS Data",
                             "unix_millis(approximate_arrival_timestamp) AS at_ms", "'shard-1' AS shard_id")
    ours = stream_rows(theirs, {"sequence_number": "seq", "stream_name": "stream", "data": "`Data`",
                                "approximate_arrival_timestamp": "timestamp_millis(at_ms)"})
    assert ours.schema.simpleString() == rows.schema.simpleString()
    assert ours.where("shard_id = 'shard-1' AND partition_key IS NULL").count() == rows.count()
    assert ours.join(rows, ["sequence_number", "stream_name", "data"]).count() == rows.count()


def in_parts(spark, root, path, start):
    """Runs a stream anew after each third of the rows arrives, in order of arrival."""
    rows = read_stream_records(spark, root)
    edges = rows.selectExpr("percentile_approx(sequence_number, array(0.33, 0.66))").first()[0]
    for low, high in zip([-1, *edges], [*edges, 2**62]):
        (rows.where(f"sequence_number > {low} AND sequence_number <= {high}").coalesce(1)
         .write.mode("append").parquet(f"{path}/rows"))
        run_until_done([start(read_record_stream(spark, f"{path}/rows"))])


def test_alerts_are_raised_once_over_restarts(spark, sf0001, tmp_path):
    def start(rows):
        return (alerts.incomplete_posts(rows).writeStream.format("parquet").option("path", f"{tmp_path}/alerts")
                .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())

    in_parts(spark, sf0001, tmp_path, start)
    got = spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{tmp_path}/alerts")
    assert normalise(got.collect()) == normalise(jobs.stream_incomplete_posts(spark, sf0001).collect())


def test_tables_are_compared_as_sets_of_rows(spark):
    schema = "ind long, country string, coordinates array<double>"
    one = spark.createDataFrame([(1, "a", [0.0, None]), (1, "a", [0.0, None]), (1, "b", None), (2, None, None), (None, "x", None)], schema)
    other = spark.createDataFrame([(1, "a", [-0.0, None]), (1, "B", None), (3, "c", None)], schema)
    assert {tuple(r) for r in unified.reconcile(one, other).collect()} == {(1, 2, 2, 1), (2, 1, 0, 0), (3, 0, 1, 0)}
    assert set(LANDED_TABLES) == set(ENTITIES)
