"""Parsing rules checked against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import follower_count_to_int, parse_timestamp


def expected_count(text):
    if text is None:
        return None
    expanded = text.replace("k", "000").replace("M", "000000")
    stripped = expanded.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?[0-9]+", stripped):
        return None
    value = int(stripped)
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def expected_time(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


count_texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789kKM.,+- ", max_size=12)),
                       min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(count_texts)
def test_follower_count_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(follower_count_to_int("s").alias("v")).collect()]
    assert got == [expected_count(t) for t in texts]


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
time_texts = st.lists(st.one_of(
    st.builds(lambda y, mo, d, h, mi, s: f"{y}-{mo}-{d} {h}:{mi}:{s}",
              st.integers(min_value=1000, max_value=9999).map(str), digits, digits, digits,
              digits, digits),
    st.text(alphabet="0123456789-: T/", max_size=20), st.none()), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(time_texts)
def test_time_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_timestamp("s").alias("v")).collect()]
    assert got == [expected_time(t) for t in texts]


def test_parsing_is_independent_of_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.createDataFrame([("2020-01-02 03:04:05",)], "s string") \
            .select(F.unix_seconds(parse_timestamp("s")).alias("u")).first()
        assert row.u == int(dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
