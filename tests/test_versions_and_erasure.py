"""Versions of streamed records with their periods, and the erasure of under-age uploaders' data."""

import datetime as dt
import json

import pytest

from feedlens.plans.erasure import MESSAGES, STREAMED, erase_underage
from feedlens.schemas import GEO, STREAM_NAMES, STREAM_RECORD_SCHEMA, TOPIC_MESSAGE_SCHEMA, USERS
from feedlens.streaming import jobs, versions
from feedlens.streaming.ingest import read_record_stream, run_until_done
from tests.helpers import  normalise
from tests.test_merged_paths import in_parts


def at(hour):
    return dt.datetime(2024, 3, 1, hour)


def stream_row(number, entity, record, hour=0):
    data = record if isinstance(record, bytes) else json.dumps(record).encode()
    return number, STREAM_NAMES[entity], "shard", "key", at(hour), data


def test_versions_have_periods_whatever_the_order(spark, tmp_path):
    # Made-up records: a country is corrected twice, and its first version delivered again.
    place = {"ind": 1, "timestamp": "2020-01-01 00:00:00", "latitude": 0.0, "longitude": None, "country": "A"}
    rows = [stream_row(1, GEO, place, 1), stream_row(2, GEO, {**place, "country": "B"}, 2),
            stream_row(3, GEO, {**place, "latitude": -0.0}, 3), stream_row(4, GEO, {**place, "country": None}, 4),
            stream_row(5, GEO, {**place, "ind": None}, 4), stream_row(6, GEO, b'{"ind": 1, "coun', 5),
            stream_row(7, GEO, {**place, "ind": 2}, 5)]
    home = f"{tmp_path}/home"
    assert versions.write_periods(spark, GEO, home).count() == 0
    for part in (rows[3:5], rows[:1] + rows[6:], rows[1:3] + rows[5:6]):
        spark.createDataFrame(part, STREAM_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rows")
        run_until_done([versions.start_version_log(read_record_stream(spark, f"{tmp_path}/rows"), GEO, home,
                                                   {"availableNow": True})])
        history = versions.write_periods(spark, GEO, home)
    assert {(r.ind, r.country, r.sequence_number, r.valid_from, r.valid_to) for r in history.collect()} == {
        (1, "A", 1, at(1), at(2)), (1, "B", 2, at(2), at(4)), (1, None, 4, at(4), None), (2, "A", 7, at(5), None)}
    found = {hour: sorted((r.ind, r.country) for r in versions.as_of(history, at(hour)).collect()) for hour in range(6)}
    assert found == {0: [], 1: [(1, "A")], 2: [(1, "B")], 3: [(1, "B")], 4: [(1, None)], 5: [(1, None), (2, "A")]}


def test_versions_are_right_over_restarts(spark, sf0001, tmp_path):
    in_parts(spark, sf0001, tmp_path,
             lambda rows: versions.start_version_log(rows, USERS, f"{tmp_path}/home", {"availableNow": True}))
    got = versions.write_periods(spark, USERS, f"{tmp_path}/home")
    want = jobs.record_version_history(spark, sf0001).where(f"table_name = '{USERS}'").drop("table_name")
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


@pytest.fixture
def held(spark):
    """Made-up uploaders 1 to 6; 1, 2 and 3 turn out to be under 18, each in another table."""
    def message(number, topic, *records):
        return number, f"socialfeed.{topic}", at(0), json.dumps({"records": [{"value": r} for r in records]})

    return {
        "user_records": spark.createDataFrame([(1, 17), (1, 40), (4, 18), (5, None), (1, 17)], "ind long, age long"),
        "post_records": spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (6, "z")], "index long, title string"),
        "geo_records": spark.createDataFrame([(3, "A"), (None, "B")], "ind long, country string"),
        STREAMED: spark.createDataFrame(
            [stream_row(1, USERS, {"ind": 2, "age": 0}), stream_row(2, GEO, {"ind": 1, "age": 3}),
             stream_row(3, GEO, {"ind": 6, "age": 3}), stream_row(4, USERS, b'{"ind": 6, "age": 1'),
             stream_row(5, USERS, {"ind": "6", "age": 1})], STREAM_RECORD_SCHEMA),
        MESSAGES: spark.createDataFrame(
            [message(1, "user", {"ind": 3, "age": 5}, {"ind": 4, "age": 30}), message(2, "pin", {"index": 2}, {"index": 2}),
             message(3, "pin", {"index": 6, "ind": 1}), message(4, "geo", {"ind": 4}, {"ind": None}), message(5, "geo"),
             (6, "socialfeed.geo", at(0), "no JSON")], TOPIC_MESSAGE_SCHEMA),
    }


def test_underage_uploaders_are_erased_everywhere_and_remembered(spark, held, tmp_path):
    log = erase_underage(held, f"{tmp_path}/first", f"{tmp_path}/keys")
    assert {tuple(r) for r in log.collect()} == {
        ("user_records", 1, 3), ("post_records", 1, 1), ("post_records", 2, 2), ("geo_records", 3, 1),
        (STREAMED, 2, 1), (STREAMED, 1, 1), (MESSAGES, 3, 1), (MESSAGES, 2, 1)}
    kept = {name: spark.read.parquet(f"{tmp_path}/first/{name}") for name in held}
    assert all(kept[name].columns == held[name].columns for name in held)
    assert normalise(kept["user_records"].collect()) == normalise([(4, 18), (5, None)])
    assert sorted(r.request_id for r in kept[MESSAGES].collect()) == [3, 4, 5, 6]
    stayed = held[STREAMED].where("sequence_number > 2")
    assert normalise(kept[STREAMED].collect()) == normalise(stayed.collect())
    review = spark.read.parquet(f"{tmp_path}/first/review").collect()
    assert sorted((r.table_name, json.loads(r.row).get("sequence_number") or json.loads(r.row).get("request_id") or 0)
                  for r in review) == [("geo_records", 0), (STREAMED, 4), (STREAMED, 5), *[(MESSAGES, i) for i in (4, 5, 6)]]
    assert erase_underage(kept, f"{tmp_path}/second", f"{tmp_path}/keys").count() == 0
    # A post of an erased key arrives again, without a user record.
    late = {"post_records": held["post_records"].where("index = 2")}
    assert [tuple(r) for r in erase_underage(late, f"{tmp_path}/third", f"{tmp_path}/keys").collect()] == [
        ("post_records", 2, 2)]
