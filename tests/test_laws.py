"""Queries without a fixed result, checked against their laws or a brute force."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.operators.clustering import kmeans_hotspots
from feedlens.operators.sessions import sessionize
from feedlens.plans import jobs


def test_sessions_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2020, 1, 1)
    rows = []
    for key, n in [("hot", 600), ("a", 20), ("b", 5)]:
        t = t0
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 200]), seconds=rnd.choice([0, 1]))
            rows.append((key, t))
    rows.append((None, t0))
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = sorted((r.k, r.session_start, r.session_end, r.post_count)
                 for r in sessionize(df, "k", "t", gap_seconds=1800, bucket_seconds=3600).collect())
    expected = []
    for key in ("a", "b", "hot"):
        times = sorted(t for k, t in rows if k == key)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=30):
                expected.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        expected.append((key, start, prev, n))
    assert got == sorted(expected)


def test_aligned_sample_keeps_key_rows_together_and_repeats(spark, sf001):
    a = jobs.sample_aligned(spark, sf001, fraction=0.1, seed=100)
    b = jobs.sample_aligned(spark, sf001, fraction=0.1, seed=100)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = {r.ind for r in a.select("ind").distinct().collect()}
    for name, key in [("post_records", "index"), ("geo_records", "ind"), ("user_records", "ind")]:
        raw = spark.read.parquet(f"{sf001}/{name}.parquet").select(F.col(key).alias("ind"))
        counts = {r.ind: r["count"] for r in raw.groupBy("ind").count().collect()}
        entity = {"post_records": "posts", "geo_records": "geo", "user_records": "users"}[name]
        got = {r.ind: r.rows for r in a.where(F.col("entity") == entity).collect()}
        assert got == {k: v for k, v in counts.items() if k in kept}
    other = {r.ind for r in jobs.sample_aligned(spark, sf001, seed=101).select("ind").collect()}
    assert other != kept


def test_stratified_sample_rate_per_category(spark, sf001):
    fraction = 0.05
    sample = jobs.stratified_sample_by_category(spark, sf001, fraction=fraction, seed=7)
    full = jobs.clean_posts(spark, sf001)
    assert sample.exceptAll(full).count() == 0
    n = {r.category: r["count"] for r in full.groupBy("category").count().collect()}
    k = {r.category: r["count"] for r in sample.groupBy("category").count().collect()}
    for cat, total in n.items():
        bound = 4 * (total * fraction * (1 - fraction)) ** 0.5 + 1
        assert abs(k.get(cat, 0) - total * fraction) <= bound
    again = jobs.stratified_sample_by_category(spark, sf001, fraction=fraction, seed=7)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, sample.collect()))


def test_approximate_reports_stay_within_their_bounds(spark, sf001):
    exact = jobs.posts_enriched(spark, sf001)  # warms the cleaned tables
    assert exact.count() > 0
    posts = jobs.clean_posts(spark, sf001)
    geo = jobs.clean_geo(spark, sf001)
    joined = posts.join(geo, "ind").toPandas()
    est = jobs.approx_distinct_posters_by_country(spark, sf001).toPandas()
    for _, row in est.iterrows():
        rows = joined[joined.country.isna()] if row.country is None else \
            joined[joined.country == row.country]
        true = rows.poster_name.dropna().nunique()
        assert row.post_count == len(rows)
        if true < 100:
            assert row.poster_count_estimate == true
        else:
            assert abs(row.poster_count_estimate - true) <= 0.1 * true
    quant = jobs.approx_follower_quantiles_by_country(spark, sf001).toPandas()
    for _, row in quant.iterrows():
        rows = joined[joined.country.isna()] if row.country is None else \
            joined[joined.country == row.country]
        values = sorted(rows.follower_count.dropna())
        assert row.n == len(values)
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            # A value spans the ranks from the count of smaller values to the
            # count of values not greater; some rank must be near p * n.
            below = sum(v < row[col] for v in values)
            upto = sum(v <= row[col] for v in values)
            tol = 0.01 * len(values)
            assert row[col] in values
            assert below <= p * len(values) + tol and upto >= p * len(values) - tol
        assert row.q25 <= row.q50 <= row.q75 <= row.q99


def test_kmeans_hotspots_is_a_fixed_point(spark):
    rnd = random.Random(5)
    centres = [(10, 10), (-40, 100), (60, -120)]
    pts = [(a + rnd.gauss(0, 3), b + rnd.gauss(0, 3)) for a, b in centres for _ in range(200)]
    pts += [pts[0]] * 20
    df = spark.createDataFrame(pts, "lat double, lon double")
    out = kmeans_hotspots(df, k=4, seed=1).toPandas().sort_values("cluster_id")
    assert list(out.cluster_id) == [0, 1, 2, 3] and out.points.sum() == len(pts)
    assert (out.points > 0).all()
    c = out[["center_lat", "center_lon"]].to_numpy()
    p = pd.DataFrame(pts, columns=["lat", "lon"]).to_numpy()
    d = ((p[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    for i, row in enumerate(out.itertuples()):
        members = p[nearest == i]
        assert len(members) == row.points
        assert abs(members[:, 0].mean() - row.center_lat) < 1e-6
        assert abs(members[:, 1].mean() - row.center_lon) < 1e-6


def test_category_classifier_accuracy_on_holdout(spark, sf001):
    out = jobs.category_classifier(spark, sf001).toPandas()
    holdout = out[out.category.notna()]
    assert (holdout.ind % 10 == 0).all() and len(holdout) > 0
    assert (holdout.category == holdout.predicted_category).mean() >= 0.8
    seen = set(jobs.clean_posts(spark, sf001).where("category is not null and ind % 10 != 0")
               .select("category").distinct().toPandas().category)
    assert set(out.predicted_category) <= seen
    unlabelled = jobs.clean_posts(spark, sf001).where("category is null").count()
    assert out.category.isna().sum() == unlabelled


def test_kmeans_refills_empty_clusters(spark):
    # Two far-apart groups of identical points and k = 3: seeding can leave a
    # cluster empty; it must be refilled from the farthest points.
    pts = [(0.0, 0.0)] * 50 + [(50.0, 50.0)] * 50 + [(0.0, 1.0)] * 5
    out = kmeans_hotspots(spark.createDataFrame(pts, "lat double, lon double"), k=3, seed=3) \
        .toPandas()
    assert len(out) == 3 and (out.points > 0).all() and out.points.sum() == len(pts)


def test_kmeans_says_when_centres_are_unsettled(spark):
    points = spark.range(2000).selectExpr("rand(1) * 90 AS lat", "rand(2) * 90 AS lon")
    with pytest.raises(RuntimeError, match="still move"):
        kmeans_hotspots(points, k=8, max_iter=1, tol=-1.0)
    few = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 4.0)], "lat double, lon double")
    assert sorted(r.points for r in kmeans_hotspots(few, k=8).collect()) == [1, 2]
    assert kmeans_hotspots(few.limit(0), k=8).count() == 0


def test_geo_hotspots_laws_on_landed_rows(spark, sf001):
    from feedlens.functions import valid_coordinates

    out = jobs.geo_kmeans_hotspots(spark, sf001, k=8).toPandas().sort_values("cluster_id")
    geo = jobs.clean_geo(spark, sf001).where(valid_coordinates("coordinates"))
    p = pd.DataFrame([tuple(r.coordinates) for r in geo.select("coordinates").collect()],
                     columns=["lat", "lon"]).to_numpy()
    assert list(out.cluster_id) == list(range(8)) and out.points.sum() == len(p)
    c = out[["center_lat", "center_lon"]].to_numpy()
    d = ((p[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    for i, row in enumerate(out.itertuples()):
        # Each point sits in a cluster whose centre is nearest (ties either way).
        members = p[(d[:, i] <= best + 1e-9)]
        assert len(members) >= row.points > 0
    nearest = d.argmin(axis=1)
    for i, row in enumerate(out.itertuples()):
        members = p[nearest == i]
        assert abs(members[:, 0].mean() - row.center_lat) < 1e-6
        assert abs(members[:, 1].mean() - row.center_lon) < 1e-6
