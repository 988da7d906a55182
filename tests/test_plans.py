"""Physical plans: built-in expressions only, no pair explosions, pruned scans."""

import tempfile

import pytest

from feedlens.plans import jobs
from feedlens.plans import reports as R

BATCH_QUERIES = [
    "clean_posts", "top_category_by_country", "top_category_by_year", "top_poster_by_country",
    "country_of_top_poster", "top_category_by_age_group", "median_followers_by_age_group",
    "users_joined_by_year", "median_followers_by_join_year",
    "median_followers_by_join_year_age_group", "top_category_by_country_year",
    "category_share_by_year", "category_trend_by_year", "posts_by_month",
    "posting_hour_by_weekday", "poster_follower_change", "top_posters_overall",
    "poster_post_counts", "posts_enriched", "account_age_at_post", "poster_sessions",
    "tag_pair_counts", "repost_groups", "raw_column_profile", "duplicate_summary",
    "conflicting_key_versions", "orphan_keys", "stream_arrival_lag",
    "stream_payload_validation", "near_duplicate_posts", "approx_distinct_posters_by_country",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_top_per_group_is_limited_before_the_shuffle(spark, sf0001):
    plan = jobs.top_category_by_country(spark, sf0001)._jdf.queryExecution() \
        .sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_reports_on_cleaned_tables_read_only_their_columns(spark, sf0001):
    out = tempfile.mkdtemp(prefix="feedlens-plan-")
    jobs.clean_posts(spark, sf0001).write.parquet(f"{out}/posts")
    jobs.clean_geo(spark, sf0001).write.parquet(f"{out}/geo")
    posts = spark.read.parquet(f"{out}/posts")
    geo = spark.read.parquet(f"{out}/geo")
    plan = plan_text(R.top_category_by_country(posts, geo))
    assert "ReadSchema: struct<ind:bigint,category:string>" in plan
    assert "ReadSchema: struct<ind:bigint,country:string>" in plan
    assert "title" not in plan


def test_report_dedup_shuffles_digest_and_needed_columns_only(spark, sf0001):
    plan = plan_text(jobs.top_category_by_country(spark, sf0001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("title" not in line and "description" not in line
                             for line in exchanges)
