"""Nothing that arrives is lost: late files, new topics, padded values, short texts."""

import os
import time
from feedlens.plans.operator_jobs import BUSY_COUNTRIES
from feedlens.sources.delimited import read_csv, write_csv
from feedlens.sources.topics import land_records, read_topic


def test_every_topic_is_landed(spark, tmp_path):
    rows = [("socialfeed.pin", 1, '{"index":1}'), ("socialfeed.new", 2, '{"ind":2}')]
    land_records(spark.createDataFrame(rows, "topic string, ind long, record string"), str(tmp_path))
    assert read_topic(spark, str(tmp_path), "socialfeed.new").collect()[0].ind == 2


def test_csv_keeps_outer_spaces(spark, tmp_path):
    names = {" Ana ", "Bo", " "}
    write_csv(spark.createDataFrame([(n, 1) for n in names], "name string, n int"), str(tmp_path / "csv"))
    assert {r.name for r in read_csv(spark, str(tmp_path / "csv")).collect()} == names


def test_busy_countries(spark):
    pins = [(i, "video" if i % 2 else "image") for i in range(6)]
    spark.createDataFrame(pins, "ind long, is_image_or_video string").createOrReplaceTempView("pin")
    places = [(0, "Peru"), (1, "Peru"), (2, "Peru"), (3, "Mali"), (4, None), (9, "Mali")]
    spark.createDataFrame(places, "ind long, country string").createOrReplaceTempView("geo")
    assert [tuple(r) for r in spark.sql(BUSY_COUNTRIES).collect()] == [("Peru", 3, 1)]
