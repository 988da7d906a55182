"""The refresh jobs on small landings written by the tests."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.cleaning import clean_geo, clean_posts, clean_users
from feedlens.plans import reports as R
from feedlens.plans.batch import CLEAN_TABLES, REPORTS, batch_refresh, incremental_refresh
from feedlens.schemas import LANDED_TABLES, RAW_SCHEMAS, TOPIC_NAMES
from feedlens.sources.topics import topic_path


def _land(spark, sf_dir, landing, where=None):
    for entity, table in LANDED_TABLES.items():
        df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
        if where is not None:
            df = df.where(where)
        (df.withColumnRenamed("topic_partition", "partition").write.mode("append")
         .option("ignoreNullFields", "false").partitionBy("partition")
         .json(topic_path(landing, TOPIC_NAMES[entity])))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_batch_refresh_is_repeatable_and_matches_cleaning(spark, sf0001):
    run = tempfile.mkdtemp(prefix="feedlens-refresh-")
    _land(spark, sf0001, f"{run}/landing")
    first = {r.table_name: r.row_count
             for r in batch_refresh(spark, f"{run}/landing", f"{run}/out").collect()}
    snapshot = {n: _rows(spark.read.parquet(f"{run}/out/{n}")) for n in first}
    second = {r.table_name: r.row_count
              for r in batch_refresh(spark, f"{run}/landing", f"{run}/out").collect()}
    assert first == second
    assert set(first) == set(CLEAN_TABLES.values()) | set(REPORTS)
    for n in first:
        assert _rows(spark.read.parquet(f"{run}/out/{n}")) == snapshot[n]
    raw = spark.read.parquet(f"{sf0001}/post_records.parquet")
    assert first["clean_posts"] == clean_posts(raw).count()


def test_batch_refresh_of_empty_landing_writes_empty_tables(spark):
    run = tempfile.mkdtemp(prefix="feedlens-refresh-empty-")
    out = {r.table_name: r.row_count
           for r in batch_refresh(spark, f"{run}/landing", f"{run}/out").collect()}
    assert set(out.values()) == {0}
    cols = spark.read.parquet(f"{run}/out/top_category_by_country").columns
    assert cols == ["country", "category", "category_count"]


def test_incremental_refresh_adds_each_distinct_record_once(spark, sf0001):
    run = tempfile.mkdtemp(prefix="feedlens-incremental-")
    landing, out, ck = f"{run}/landing", f"{run}/out", f"{run}/ck"
    cleaners = {"posts": clean_posts, "geo": clean_geo, "users": clean_users}

    def expected(where):
        got = {}
        for entity, table in LANDED_TABLES.items():
            raw = spark.read.parquet(f"{sf0001}/{table}.parquet")
            if where is not None:
                raw = raw.where(where)
            got[entity] = cleaners[entity](raw)
        return got

    zero = F.col("topic_partition") == 0
    _land(spark, sf0001, landing, where=zero)
    incremental_refresh(spark, landing, out, ck)
    for entity, df in expected(zero).items():
        assert _rows(spark.read.parquet(f"{out}/{CLEAN_TABLES[entity]}")) == _rows(df)
    for _ in range(2):
        _land(spark, sf0001, landing)
        summary = {r.table_name: r for r in incremental_refresh(spark, landing, out, ck).collect()}
        for entity, df in expected(None).items():
            assert _rows(spark.read.parquet(f"{out}/{CLEAN_TABLES[entity]}")) == _rows(df)
    assert all(r.rows_added_last_round == 0 for r in summary.values())


def test_raw_schemas_have_the_landed_fields(spark, sf0001):
    for entity, table in LANDED_TABLES.items():
        landed = spark.read.parquet(f"{sf0001}/{table}.parquet").drop("topic_partition")
        assert T.StructType([f for f in landed.schema.fields]).simpleString() == \
            RAW_SCHEMAS[entity].simpleString()


def test_bucketed_refresh_joins_without_shuffle(spark, sf0001):
    from feedlens.plans import reports as R
    from feedlens.plans.batch import _read_clean

    run = tempfile.mkdtemp(prefix="feedlens-bucketed-")
    _land(spark, sf0001, f"{run}/landing")
    prefix = "t" + run.rsplit("-", 1)[-1].lower() + "_"
    plain = {r.table_name: r.row_count
             for r in batch_refresh(spark, f"{run}/landing", f"{run}/plain").collect()}
    bucketed = {r.table_name: r.row_count
                for r in batch_refresh(spark, f"{run}/landing", f"{run}/bucketed", buckets=4,
                                       table_prefix=prefix).collect()}
    assert plain == bucketed
    for name in REPORTS:
        assert _rows(spark.read.parquet(f"{run}/plain/{name}")) == \
            _rows(spark.read.parquet(f"{run}/bucketed/{name}"))
    posts = _read_clean(spark, f"{run}/bucketed", "posts", 4, prefix)
    geo = _read_clean(spark, f"{run}/bucketed", "geo", 4, prefix)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = R.posts_geo_rows(posts, geo)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_landed_messages_read_back_through_the_refresh(spark, sf0001):
    from feedlens.plans import jobs
    from feedlens.schemas import RAW_POST_SCHEMA

    run = tempfile.mkdtemp(prefix="feedlens-landed-")
    records = jobs.land_topic_messages(spark, sf0001, landing=f"{run}/landing", partitions=2)
    batch_refresh(spark, f"{run}/landing", f"{run}/out")
    posts = records.where(F.col("topic") == TOPIC_NAMES["posts"]) \
        .select(F.from_json("record", RAW_POST_SCHEMA).alias("r")).select("r.*")
    assert _rows(spark.read.parquet(f"{run}/out/clean_posts")) == _rows(clean_posts(posts))
    assert spark.read.parquet(f"{run}/out/clean_posts").count() > 0


def test_streams_are_cleaned_before_their_shuffle(spark, sf0001, tmp_path):
    (spark.read.parquet(f"{sf0001}/post_records.parquet").drop("topic_partition")
     .write.parquet(str(tmp_path / "in")))
    raw = spark.read.parquet(str(tmp_path / "in"))
    query = (clean_posts(spark.readStream.schema(raw.schema).parquet(str(tmp_path / "in"))).writeStream.format("parquet")
             .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    after, before = query._jsq.explainInternal(False).split("Exchange", 1)
    assert " AS ind#" in before and " AS ind#" not in after
    assert _rows(spark.read.parquet(str(tmp_path / "out"))) == _rows(clean_posts(raw))


def test_refresh_reports_equal_those_of_the_joined_rows(spark, tmp_path, monkeypatch):
    """Also with odd ages, dates and counts, NULLs and repeated keys, and countries that tie."""
    posts = [(1, "art", "10"), (1, "art", "25k"), (2, None, "7"), (3, "diy", None), (4, "art", "9"), (5, None, None),
             (None, "art", "8"), (6, "diy", "25k"), (7, "art", "11"), (8, "diy", "12")]
    geo = [(1, "2018-01-01 00:00:00", "A"), (1, "2022-12-31 23:59:59", "B"), (2, "2019-05-06 07:08:09", None),
           (3, "2017-12-31 23:59:59", "A"), (4, None, "A"), (5, "2020-01-01 00:00:00", "C"), (6, "soon", "B"),
           (7, "0001-01-01 00:00:00", ""), (8, "2018-06-01 00:00:00", "A")]
    users = [(1, 17, "2015-01-01 00:00:00"), (1, 18, "2015-12-31 23:59:59"), (2, 24, "2015-03-01 00:00:00"),
             (3, 25, "2020-12-31 23:59:59"), (4, None, "2016-01-01 00:00:00"), (5, 51, None), (6, 50, "2021-01-01 00:00:00"),
             (7, 20, "2015-07-01 00:00:00"), (8, 22, "2015-07-01 00:00:00")]
    rows = {
        "posts": [(k, f"u{i}", "t", "d", f"p{i % 3}", n, "a", "image", None, 1, "x", c) for i, (k, c, n) in enumerate(posts)],
        "geo": [(k, t, 1.0, 2.0, c) for k, t, c in geo],
        "users": [(k, "Ann", "Lee", a, t) for k, a, t in users],
    }
    for entity, values in rows.items():
        (spark.createDataFrame(values, RAW_SCHEMAS[entity]).withColumn("partition", F.lit(0)).write.partitionBy("partition")
         .json(topic_path(str(tmp_path / "landing"), TOPIC_NAMES[entity])))
    find, read = REPORTS["country_of_top_poster"], []
    with monkeypatch.context() as patch:
        patch.setitem(REPORTS, "country_of_top_poster", lambda pg, pu, u: read.extend(pg.inputFiles()) or find(pg, pu, u))
        batch_refresh(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    clean = [spark.read.parquet(str(tmp_path / "out" / t)) for t in CLEAN_TABLES.values()]
    pg, pu = R.posts_geo_rows(clean[0], clean[1]), R.posts_users_rows(clean[0], clean[2])
    for name, build in REPORTS.items():
        single = build(pg, pu, clean[2])
        assert single.count() > 0
        assert _rows(spark.read.parquet(str(tmp_path / "out" / name))) == _rows(single), name
    assert read and all("top_poster_by_country" in path for path in read)


def test_streams_digest_each_record_once(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/geo_records.parquet").drop("topic_partition")
    raw.write.parquet(str(tmp_path / "in"))
    query = (clean_geo(spark.readStream.schema(raw.schema).parquet(str(tmp_path / "in"))).writeStream.format("parquet")
             .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert query._jsq.explainInternal(False).count("sha2(") == 1
