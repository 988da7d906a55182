"""Edge cases of cleaning and the daily reports on small hand-built rows."""

import datetime as dt

from feedlens.operators.cleaning import clean_geo, clean_posts, clean_users
from feedlens.plans import reports as R
from feedlens.schemas import (
    CLEAN_GEO_SCHEMA,
    CLEAN_POST_SCHEMA,
    CLEAN_USER_SCHEMA,
    RAW_GEO_SCHEMA,
    RAW_POST_SCHEMA,
    RAW_USER_SCHEMA,
)

PH_TITLE = "No Title Data Available"
PH_DESC = "No description available Story format"
PH_USER = "User Info Error"
PH_TAGS = "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"
PH_IMG = "Image src error."


def post(index, category="art", follower="10", poster="p", downloaded=1, title="t",
         description="d", tags="a,b", save="Local save in /data/art", image="https://x/1.jpg",
         unique_id=None):
    return (index, unique_id or f"u{index}", title, description, poster, follower, tags, "image",
            image, downloaded, save, category)


def geo(ind, country="C", ts="2020-01-02 03:04:05", lat=1.0, lon=2.0):
    return (ind, ts, lat, lon, country)


def user(ind, age=20, joined="2016-05-06 07:08:09", first="Ann", last="Lee"):
    return (ind, first, last, age, joined)


def P(spark, rows):
    return clean_posts(spark.createDataFrame(rows, RAW_POST_SCHEMA))


def G(spark, rows):
    return clean_geo(spark.createDataFrame(rows, RAW_GEO_SCHEMA))


def U(spark, rows):
    return clean_users(spark.createDataFrame(rows, RAW_USER_SCHEMA))


def test_golden_row_placeholders_all_become_null(spark):
    row = (7528, "fbe53c66-3442-4773-b19e-d3ec6f54dddf", PH_TITLE, PH_DESC, PH_USER, PH_USER,
           PH_TAGS, "multi-video(story page format)", PH_IMG, 0,
           "Local save in /data/mens-fashion", "mens-fashion")
    out = clean_posts(spark.createDataFrame([row], RAW_POST_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [
        (7528, "fbe53c66-3442-4773-b19e-d3ec6f54dddf", None, None, None, None, None,
         "multi-video(story page format)", None, "/data/mens-fashion", "mens-fashion")]


def test_dedup_runs_on_raw_records_before_cleaning(spark):
    rows = [post(1), post(1), post(1, downloaded=0)]
    out = P(spark, rows).collect()
    # Exact copies collapse; a copy differing only in `downloaded` survives and
    # looks identical after cleaning.
    assert len(out) == 2 and out[0] == out[1]


def test_near_miss_placeholders_and_empty_strings_stay(spark):
    rows = [post(1, title="", poster="user info error", description=PH_DESC.lower())]
    r = P(spark, rows).first()
    assert r.title == "" and r.poster_name == "user info error"
    assert r.description == PH_DESC.lower()


def test_follower_count_parsing(spark):
    texts = ["0", "613", "25k", "2M", "1.5k", "5K", "1,200", "3000M", "", None, PH_USER, " 42 "]
    rows = [post(i, follower=t) for i, t in enumerate(texts)]
    got = {r.ind: r.follower_count for r in P(spark, rows).collect()}
    assert [got[i] for i in range(len(texts))] == [
        0, 613, 25000, 2000000, None, None, None, None, None, None, None, 42]


def test_save_location_label_removed_everywhere(spark):
    r = P(spark, [post(1, save="Local save in /data/x/Local save in archive")]).first()
    assert r.save_location == "/data/x/archive"


def test_geo_cleaning_keeps_null_parts_and_rejects_bad_times(spark):
    rows = [geo(1, lat=None, lon=5.5), geo(2, ts="2021-02-30 01:00:00"), geo(3, ts=""),
            geo(4, ts="28/08/2020 03:52"), geo(5, lat=123.0, country="X ")]
    got = {r.ind: r for r in G(spark, rows).collect()}
    assert got[1].coordinates == [None, 5.5]
    assert got[2].timestamp is None and got[3].timestamp is None and got[4].timestamp is None
    assert got[5].coordinates == [123.0, 2.0] and got[5].country == "X "
    assert got[1].timestamp == dt.datetime(2020, 1, 2, 3, 4, 5)


def test_user_name_null_when_a_part_is_null(spark):
    got = {r.ind: r for r in U(spark, [user(1, last=None), user(2), user(3, age=118)]).collect()}
    assert got[1].user_name is None and got[2].user_name == "Ann Lee" and got[3].age == 118


def test_ties_go_to_smallest_label_and_null_category_scores_zero(spark):
    posts = P(spark, [post(1, "travel"), post(2, "art"), post(3, None), post(4, None),
                      post(5, None)])
    g = G(spark, [geo(i, "A") for i in range(1, 6)] + [geo(9, "B")])
    got = [tuple(r) for r in R.top_category_by_country(posts, g).collect()]
    assert got == [("A", "art", 1)]
    only_null = P(spark, [post(1, None)])
    got = [tuple(r) for r in R.top_category_by_country(only_null, G(spark, [geo(1, "Z")])).collect()]
    assert got == [("Z", None, 0)]


def test_age_bands_and_medians(spark):
    ages = [17, 18, 24, 25, 35, 36, 50, 51, None]
    users = U(spark, [user(i, age=a) for i, a in enumerate(ages)])
    posts = P(spark, [post(i, follower=str(i + 1)) for i in range(len(ages))])
    bands = {r.age_group: r.median_follower_count
             for r in R.median_followers_by_age_group(posts, users).collect()}
    assert bands == {None: 5.0, "18-24": 2.5, "25-35": 4.5, "36-50": 6.5, "50+": 8.0}


def test_median_is_exact_and_interpolated(spark):
    posts = P(spark, [post(1, follower="1"), post(2, follower="4"), post(3, follower=None),
                      post(4, follower=None, category="b")])
    got = {r.category: r.median_follower_count
           for r in R.median_followers_by_category(posts).collect()}
    assert got == {"art": 2.5, "b": None}


def test_year_filters_are_inclusive(spark):
    years = [2017, 2018, 2022, 2023]
    posts = P(spark, [post(i) for i in range(4)])
    g = G(spark, [geo(i, ts=f"{y}-06-01 00:00:00") for i, y in enumerate(years)])
    assert sorted(r.post_year for r in R.top_category_by_year(posts, g).collect()) == [2018, 2022]
    joins = [2014, 2015, 2020, 2021]
    users = U(spark, [user(i, joined=f"{y}-06-01 00:00:00") for i, y in enumerate(joins)])
    assert sorted(r.post_year for r in R.users_joined_by_year(users).collect()) == [2015, 2020]


def test_one_person_with_three_posts_counts_three(spark):
    users = U(spark, [user(i, first="Bo", last="Li") for i in range(3)])
    assert [tuple(r) for r in R.users_joined_by_year(users).collect()] == [(2016, 3)]


def test_unmatched_and_null_keys_drop_out_of_joins(spark):
    posts = P(spark, [post(1), post(None), post(2)])
    g = G(spark, [geo(1), geo(None), geo(3)])
    assert R.category_counts_by_country(posts, g).collect()[0].post_count == 1


def test_country_of_top_poster_breaks_ties_and_ranks_null_last(spark):
    posts = P(spark, [post(1, follower="5"), post(2, follower="5"), post(3, follower=None)])
    g = G(spark, [geo(1, "B"), geo(2, "A"), geo(3, None)])
    assert [tuple(r) for r in R.country_of_top_poster(posts, g).collect()] == [("A", 5)]


def test_empty_input_keeps_schema(spark):
    empty_p = clean_posts(spark.createDataFrame([], RAW_POST_SCHEMA))
    empty_g = clean_geo(spark.createDataFrame([], RAW_GEO_SCHEMA))
    empty_u = clean_users(spark.createDataFrame([], RAW_USER_SCHEMA))
    assert empty_p.schema == CLEAN_POST_SCHEMA
    assert [f.dataType for f in empty_g.schema] == [f.dataType for f in CLEAN_GEO_SCHEMA]
    assert [f.dataType for f in empty_u.schema] == [f.dataType for f in CLEAN_USER_SCHEMA]
    assert R.top_category_by_country(empty_p, empty_g).count() == 0
    assert R.country_of_top_poster(empty_p, empty_g).count() == 0


def test_reports_ignore_input_order_and_repeats(spark, sf0001):
    from feedlens.plans import jobs

    raw = spark.read.parquet(f"{sf0001}/post_records.parquet")
    doubled = raw.unionByName(raw).orderBy("unique_id")
    geo_df = clean_geo(spark.read.parquet(f"{sf0001}/geo_records.parquet"))
    once = R.top_category_by_country(clean_posts(raw), geo_df)
    twice = R.top_category_by_country(clean_posts(doubled), geo_df)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert jobs.top_category_by_country(spark, sf0001).count() == once.count()
