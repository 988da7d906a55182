"""Reports over the cleaned posts, geo and users tables.

Each function takes cleaned DataFrames and returns a lazy plan. Grouping is
on labels as stored: NULL is a group, and case, white space and accents
matter. Counts of a category use ``count(category)``, so posts without a
category score 0. Rankings break ties by the label in ascending code-point
order with NULL last, so every result is deterministic.

Aggregations are all decomposable (count, max, exact median maps, sketches)
and run with map-side partial aggregation, so a poster or country holding a
large share of the rows does not load a single task. Windows only ever run
over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import age_group
from feedlens.operators.joins import enrich, with_geo, with_users
from feedlens.operators.ranking import top_overall, top_per_group

DEFAULT_POST_YEARS = (2018, 2022)
DEFAULT_JOIN_YEARS = (2015, 2020)


def _by_count_then(label: str):
    return [F.desc("category_count"), F.asc_nulls_last(label)]


# ---------------------------------------------------------------------------
# The nine daily reports
#
# Each join-based report has a ``*_from`` form over already-joined rows, so
# a refresh can join posts to geo and to users once and derive all reports
# from those two narrow tables.

def posts_geo_rows(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """The posts-geo join, narrowed to the columns the daily reports read."""
    return with_geo(posts.select("ind", "category", "poster_name", "follower_count"),
                    geo.select("ind", "country", "timestamp"))


def posts_users_rows(posts: DataFrame, users: DataFrame) -> DataFrame:
    """The posts-users join, narrowed to the columns the daily reports read."""
    return with_users(posts.select("ind", "category", "follower_count"),
                      users.select("ind", "age", "date_joined"))


def top_category_by_country_from(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("country", "category") \
        .agg(F.count("category").alias("category_count"))
    return top_per_group(counts, ["country"], _by_count_then("category")) \
        .select("country", "category", "category_count")


def top_category_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """The most-posted category in each country."""
    return top_category_by_country_from(
        with_geo(posts.select("ind", "category"), geo.select("ind", "country")))


def top_category_by_year_from(rows: DataFrame,
                              years: tuple[int, int] = DEFAULT_POST_YEARS) -> DataFrame:
    first, last = years
    counts = (rows.select(F.year("timestamp").alias("post_year"), "category")
              .where(F.col("post_year").between(first, last))
              .groupBy("post_year", "category")
              .agg(F.count("category").alias("category_count")))
    return top_per_group(counts, ["post_year"], _by_count_then("category")) \
        .select("post_year", "category", "category_count")


def top_category_by_year(posts: DataFrame, geo: DataFrame,
                         years: tuple[int, int] = DEFAULT_POST_YEARS) -> DataFrame:
    """The most-posted category in each posting year within ``years`` (inclusive)."""
    first, last = years
    dated = geo.select("ind", "timestamp").where(F.year("timestamp").between(first, last))
    return top_category_by_year_from(with_geo(posts.select("ind", "category"), dated), years)


def top_poster_by_country_from(rows: DataFrame) -> DataFrame:
    maxima = rows.groupBy("country", "poster_name") \
        .agg(F.max("follower_count").alias("max_follower_count"))
    order = [F.desc_nulls_last("max_follower_count"), F.asc_nulls_last("poster_name")]
    return top_per_group(maxima, ["country"], order) \
        .select("country", "poster_name", "max_follower_count")


def top_poster_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """The poster (by the post's poster_name) with the most followers per country."""
    return top_poster_by_country_from(
        with_geo(posts.select("ind", "poster_name", "follower_count"),
                 geo.select("ind", "country")))


def country_of_top_poster_from(rows: DataFrame) -> DataFrame:
    maxima = rows.groupBy("country").agg(F.max("follower_count").alias("max_follower_count"))
    return top_overall(maxima, [F.desc_nulls_last("max_follower_count"),
                                F.asc_nulls_last("country")])


def country_of_top_poster(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """The one country holding the largest follower count of any post."""
    return country_of_top_poster_from(
        with_geo(posts.select("ind", "follower_count"), geo.select("ind", "country")))


def _posts_users_bands(posts: DataFrame, users: DataFrame, *post_cols: str) -> DataFrame:
    return with_users(posts.select("ind", *post_cols), users.select("ind", "age")) \
        .withColumn("age_group", age_group("age"))


def top_category_by_age_group_from(rows: DataFrame) -> DataFrame:
    counts = (rows.withColumn("age_group", age_group("age"))
              .groupBy("age_group", "category")
              .agg(F.count("category").alias("category_count")))
    return top_per_group(counts, ["age_group"], _by_count_then("category")) \
        .select("age_group", "category", "category_count")


def top_category_by_age_group(posts: DataFrame, users: DataFrame) -> DataFrame:
    """The most-posted category in each uploader age band (NULL band included)."""
    return top_category_by_age_group_from(
        with_users(posts.select("ind", "category"), users.select("ind", "age")))


def median_followers_by_age_group_from(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("age_group", age_group("age"))
            .groupBy("age_group")
            .agg(F.median("follower_count").alias("median_follower_count")))


def median_followers_by_age_group(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Exact median follower count of joined posts per uploader age band."""
    return median_followers_by_age_group_from(
        with_users(posts.select("ind", "follower_count"), users.select("ind", "age")))


def users_joined_by_year(users: DataFrame,
                         years: tuple[int, int] = DEFAULT_JOIN_YEARS) -> DataFrame:
    """User rows per sign-up year (named post_year), within ``years`` inclusive.

    A user row stands for one post, so a person with three posts adds three.
    """
    first, last = years
    return (users.select(F.year("date_joined").alias("post_year"), "date_joined")
            .where(F.col("post_year").between(first, last))
            .groupBy("post_year")
            .agg(F.count("date_joined").alias("number_users_joined")))


def median_followers_by_join_year_from(rows: DataFrame,
                                       years: tuple[int, int] = DEFAULT_JOIN_YEARS) -> DataFrame:
    first, last = years
    return (rows.select(F.year("date_joined").alias("post_year"), "follower_count")
            .where(F.col("post_year").between(first, last))
            .groupBy("post_year")
            .agg(F.median("follower_count").alias("median_follower_count")))


def median_followers_by_join_year(posts: DataFrame, users: DataFrame,
                                  years: tuple[int, int] = DEFAULT_JOIN_YEARS) -> DataFrame:
    """Exact median follower count of joined posts per uploader sign-up year."""
    first, last = years
    joined = users.select("ind", "date_joined").where(F.year("date_joined").between(first, last))
    return median_followers_by_join_year_from(
        with_users(posts.select("ind", "follower_count"), joined), years)


def median_followers_by_join_year_age_group_from(
        rows: DataFrame, years: tuple[int, int] = DEFAULT_JOIN_YEARS) -> DataFrame:
    first, last = years
    return (rows.select(age_group("age").alias("age_group"),
                        F.year("date_joined").alias("post_year"), "follower_count")
            .where(F.col("post_year").between(first, last))
            .groupBy("age_group", "post_year")
            .agg(F.median("follower_count").alias("median_follower_count")))


def median_followers_by_join_year_age_group(
        posts: DataFrame, users: DataFrame,
        years: tuple[int, int] = DEFAULT_JOIN_YEARS) -> DataFrame:
    """Exact median follower count per uploader age band and sign-up year."""
    first, last = years
    joined = users.select("ind", "age", "date_joined") \
        .where(F.year("date_joined").between(first, last))
    return median_followers_by_join_year_age_group_from(
        with_users(posts.select("ind", "follower_count"), joined), years)


# ---------------------------------------------------------------------------
# Category and time analyses over the posts-geo join


def _posts_geo(posts: DataFrame, geo: DataFrame, post_cols, geo_cols) -> DataFrame:
    return with_geo(posts.select("ind", *post_cols), geo.select("ind", *geo_cols))


def top_category_by_country_year(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """The most-posted category per (country, posting year); no year filter."""
    counts = (_posts_geo(posts, geo, ["category"],
                         ["country", F.year("timestamp").alias("post_year")])
              .groupBy("country", "post_year", "category")
              .agg(F.count("category").alias("category_count")))
    return top_per_group(counts, ["country", "post_year"], _by_count_then("category")) \
        .select("country", "post_year", "category", "category_count")


def category_counts_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per (country, category) pair: category_count and all-row post_count."""
    return (_posts_geo(posts, geo, ["category"], ["country"])
            .groupBy("country", "category")
            .agg(F.count("category").alias("category_count"),
                 F.count(F.lit(1)).alias("post_count")))


def top3_categories_by_country(posts: DataFrame, geo: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-posted categories of each country, ranked 1..n."""
    pairs = category_counts_by_country(posts, geo)
    return top_per_group(pairs, ["country"], _by_count_then("category"), n=n, rank_col="rank") \
        .select("country", F.col("rank").cast("int").alias("rank"), "category", "category_count")


def _dated_categories(posts: DataFrame, geo: DataFrame) -> DataFrame:
    return (_posts_geo(posts, geo, ["category"], ["timestamp"])
            .where(F.col("category").isNotNull() & F.col("timestamp").isNotNull())
            .select("category", F.year("timestamp").alias("post_year")))


def category_share_by_year(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Each category's share of the dated, categorised posts of a posting year."""
    counts = _dated_categories(posts, geo).groupBy("post_year", "category") \
        .agg(F.count(F.lit(1)).alias("post_count"))
    year_total = F.sum("post_count").over(Window.partitionBy("post_year"))
    return counts.withColumn("share", F.col("post_count") / year_total)


def category_trend_by_year(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Year-over-year change of each category's post count.

    The previous year's count comes from a range frame of exactly one year
    back, so a gap year gives 0 rather than an older year's count.
    """
    counts = _dated_categories(posts, geo).groupBy("category", "post_year") \
        .agg(F.count(F.lit(1)).alias("post_count"))
    prev = F.sum("post_count").over(
        Window.partitionBy("category").orderBy("post_year").rangeBetween(-1, -1))
    return (counts.withColumn("prev_year_count", F.coalesce(prev, F.lit(0)).cast("long"))
            .withColumn("change", F.col("post_count") - F.col("prev_year_count")))


def posts_by_month(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Monthly posts, distinct posters and largest follower count."""
    return (_posts_geo(posts, geo, ["poster_name", "follower_count"], ["timestamp"])
            .where(F.col("timestamp").isNotNull())
            .groupBy(F.date_format("timestamp", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.count_distinct("poster_name").alias("poster_count"),
                 F.max("follower_count").alias("max_follower_count")))


def posting_hour_by_weekday(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per ISO weekday (1 = Monday) and hour of the UTC posting time."""
    return (_posts_geo(posts, geo, [], ["timestamp"])
            .where(F.col("timestamp").isNotNull())
            .groupBy((F.weekday("timestamp") + 1).alias("weekday"),
                     F.hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("post_count")))


def median_followers_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined posts and their exact median follower count per country."""
    return (_posts_geo(posts, geo, ["follower_count"], ["country"])
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.median("follower_count").alias("median_follower_count")))


def poster_follower_change(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Follower count at each poster's earliest and latest dated post.

    ``min``/``max`` of (time, follower_count) structs pick the first row (the
    smallest count on a tied time) and the last row (the largest count) with
    plain partial aggregation, so a very active poster needs no window.
    """
    rows = (_posts_geo(posts, geo, ["poster_name", "follower_count"], ["timestamp"])
            .where(F.col("poster_name").isNotNull() & F.col("timestamp").isNotNull()
                   & F.col("follower_count").isNotNull()))
    pair = F.struct("timestamp", "follower_count")
    agg = rows.groupBy("poster_name").agg(F.min(pair).alias("first"), F.max(pair).alias("last"),
                                          F.count(F.lit(1)).alias("post_count"))
    return agg.select(
        "poster_name",
        F.col("first.timestamp").alias("first_time"),
        F.col("first.follower_count").alias("first_follower_count"),
        F.col("last.timestamp").alias("last_time"),
        F.col("last.follower_count").alias("last_follower_count"),
        (F.col("last.follower_count").cast("long") - F.col("first.follower_count").cast("long"))
        .alias("change"),
        "post_count",
    )


def approx_distinct_posters_by_country(posts: DataFrame, geo: DataFrame,
                                       lg_config_k: int = 14) -> DataFrame:
    """Joined posts and an HLL estimate of distinct posters per country.

    The sketch (about 0.8% standard error at ``lg_config_k`` 14) keeps small
    counts exact in its list mode; per-partition sketches merge, so the cost
    stays flat however large the history grows. Sketches leave out empty texts,
    so names are counted behind a constant character.
    """
    return (_posts_geo(posts, geo, ["poster_name"], ["country"])
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "poster_name"), lg_config_k))
                 .cast("double").alias("poster_count_estimate")))


def approx_follower_quantiles_by_country(posts: DataFrame, geo: DataFrame,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of follower counts per country.

    ``percentile_approx`` returns input values with rank error at most
    n / ``accuracy``.
    """
    q = F.percentile_approx("follower_count", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = (_posts_geo(posts, geo, ["follower_count"], ["country"])
           .groupBy("country")
           .agg(F.count("follower_count").alias("n"), q.alias("q")))
    return agg.select("country", "n", *[F.col("q").getItem(i).alias(name) for i, name in
                                        enumerate(["q25", "q50", "q75", "q99"])])


# ---------------------------------------------------------------------------
# Posts alone


def median_followers_by_category(posts: DataFrame) -> DataFrame:
    """Posts and their exact median follower count per category."""
    return posts.groupBy("category").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.median("follower_count").alias("median_follower_count"))


def _named_posters(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("poster_name").isNotNull())


def top_posters_overall(posts: DataFrame, n: int = 10) -> DataFrame:
    """Leaderboard of the ``n`` posters with the largest follower counts."""
    per_poster = _named_posters(posts).groupBy("poster_name").agg(
        F.max("follower_count").alias("max_follower_count"),
        F.count(F.lit(1)).alias("post_count"))
    order = [F.desc_nulls_last("max_follower_count"), F.asc("poster_name")]
    top = top_overall(per_poster, order, n)
    # The window below sees at most n rows: the distributed top-k ran first.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "poster_name", "max_follower_count", "post_count")


def top_poster_by_category(posts: DataFrame) -> DataFrame:
    """The poster with the largest follower count in each category."""
    maxima = posts.groupBy("category", "poster_name") \
        .agg(F.max("follower_count").alias("max_follower_count"))
    order = [F.desc_nulls_last("max_follower_count"), F.asc_nulls_last("poster_name")]
    return top_per_group(maxima, ["category"], order) \
        .select("category", "poster_name", "max_follower_count")


def poster_post_counts(posts: DataFrame) -> DataFrame:
    """Posts, distinct post keys and distinct categories per poster."""
    return _named_posters(posts).groupBy("poster_name").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.count_distinct("ind").alias("distinct_posts"),
        F.count_distinct("category").alias("category_count"))


def media_type_mix_by_category(posts: DataFrame) -> DataFrame:
    """Share of each media type within each category."""
    counts = posts.groupBy("category", "is_image_or_video") \
        .agg(F.count(F.lit(1)).alias("post_count"))
    total = F.sum("post_count").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("post_count") / total)


# ---------------------------------------------------------------------------
# Users and the three-way join


def users_joined_by_month(users: DataFrame) -> DataFrame:
    """Monthly sign-up rows and distinct user names; no year filter."""
    return (users.where(F.col("date_joined").isNotNull())
            .groupBy(F.date_format("date_joined", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("user_rows"),
                 F.count_distinct("user_name").alias("distinct_names")))


def posts_enriched(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Each cleaned post with its place, posting time and uploader."""
    return enrich(posts, geo, users)


def age_group_by_country(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Posts and exact median follower count per (country, uploader age band)."""
    return (enrich(posts, geo, users)
            .groupBy("country", "age_group")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.median("follower_count").alias("median_follower_count")))


def _dated_enriched(posts, geo, users) -> DataFrame:
    return enrich(posts, geo, users).where(
        F.col("post_time").isNotNull() & F.col("date_joined").isNotNull())


def signup_cohort_posting(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Posts by uploader sign-up year and posting year, and how many precede sign-up."""
    return (_dated_enriched(posts, geo, users)
            .groupBy(F.year("date_joined").alias("join_year"),
                     F.year("post_time").alias("post_year"))
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.count(F.when(F.col("post_time") < F.col("date_joined"), 1))
                 .alias("before_signup")))


def account_age_at_post(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Days from sign-up to posting, per category: rows, exact median, negatives."""
    seconds = F.unix_seconds("post_time") - F.unix_seconds("date_joined")
    days = F.floor(seconds / F.lit(86400.0))
    return (_dated_enriched(posts, geo, users)
            .withColumn("days", days)
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.median("days").alias("median_days"),
                 F.count(F.when(F.col("days") < 0, 1)).alias("negative_count")))


def approx_median_followers_by_age_group(posts: DataFrame, users: DataFrame,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate median follower count per age band, rank error n / accuracy."""
    return (_posts_users_bands(posts, users, "follower_count")
            .groupBy("age_group")
            .agg(F.count("follower_count").alias("n"),
                 F.percentile_approx("follower_count", 0.5, accuracy).alias("approx_median")))
