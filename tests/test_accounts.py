"""Networks, jumps and masked releases on small made-up rows."""

import datetime as dt
import random

import pytest

from feedlens.operators.movements import location_jumps
from feedlens.operators.networks import repost_networks
from feedlens.operators.release import anonymised


def test_networks_of_a_text_that_very_many_post(spark):
    rows = [(f"p{i:04}", "Hot  text", "Same") for i in range(3000)]
    rows += [("p0007", "bridge", ""), ("zoe", " BRIDGE ", " "), ("Zoe", "alone", "x"), ("zoe", " ", ""), ("yan", "", " "),
             (None, "alone", "x"), ("max", None, "x")]
    got = {r.poster_name: tuple(r)[1:] for r in repost_networks(
        spark.createDataFrame(rows, "poster_name string, title string, description string")).collect()}
    assert len(got) == 3001 and {v[:2] for v in got.values()} == {("p0000", 3001)}
    assert got["p0007"][2] == 2 and got["zoe"][2] == got["p0100"][2] == 1


def test_no_texts_no_networks(spark):
    assert repost_networks(spark.createDataFrame([], "poster_name string, title string, description string")).count() == 0


def test_jumps_over_the_edge_of_a_month(spark):
    def at(day, hour=0, month=1):
        return dt.datetime(2020, month, day, hour, tzinfo=dt.timezone.utc)

    rows = [("a", at(31, 23), 0.0, 0.0), ("a", at(1, 0, 2), 0.0, 90.0), ("a", at(1, 0, 2), 0.0, 90.0), ("a", at(1, 0, 5), 0.0, 91.0),
            ("b", at(3), 10.0, 10.0), ("b", at(3), 10.0, 11.0), ("b", at(3), 10.0, 11.5), ("c", at(4), 0.0, 179.9), ("c", at(4), 0.0, -179.9)]
    got = location_jumps(spark.createDataFrame(rows, "poster_name string, time timestamp, latitude double, longitude double"))
    found = {(r.poster_name, r.to_longitude, round(r.distance_km)) for r in got.collect()}
    assert found == {("a", 90.0, 10008), ("b", 11.0, 110)}


@pytest.mark.parametrize("k", [1, 3])
def test_small_groups_are_masked(spark, k):
    rng = random.Random(k)
    day = dt.datetime(2020, 5, 5, tzinfo=dt.timezone.utc)
    rows = [(rng.choice([None, *range(12)]), "c", "image", rng.choice([None, day]), rng.choice([None, "X", "x"]),
             rng.choice([None, "18-24"]), rng.choice([None, day])) for _ in range(40)]
    frame = spark.createDataFrame(rows, "ind long, category string, is_image_or_video string, post_time timestamp, "
                                        "country string, age_group string, date_joined timestamp")
    traits = [(r[4], r[5], r[6] and 2020) for r in rows]
    size = {t: len({r[0] for r, u in zip(rows, traits) if u == t and r[0] is not None}) for t in traits}
    want = [("c", "image", r[3] and 2020, *(t if size[t] >= k else (None,) * 3)) for r, t in zip(rows, traits)]
    assert sorted(map(tuple, anonymised(frame, k).collect()), key=str) == sorted(want, key=str)
