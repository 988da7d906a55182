"""One query per building block, each run over the whole landed tables.

These show what every projection, parser, join, aggregate and ranking step
does on its own, on real rows, so each can be checked in isolation. Every
function takes ``(spark, root)`` like the reports in ``jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import (
    age_group,
    coordinates,
    expand_count_suffix,
    follower_count_to_int,
    format_timestamp,
    full_name,
    parse_timestamp,
    strip_text,
)
from feedlens.operators.cleaning import distinct_records, nullify
from feedlens.operators.joins import with_geo, with_users
from feedlens.operators.ranking import top_overall, top_per_group
from feedlens.plans.jobs import cleaned
from feedlens.plans.views import register_views
from feedlens.schemas import (
    CLEAN_POST_COLUMNS,
    GEO,
    PLACEHOLDERS,
    POSTS,
    RAW_GEO_SCHEMA,
    SAVE_LOCATION_LABEL,
    USERS,
)
from feedlens.session import use_utc
from feedlens.sources.tables import read_landed, read_stream_records
from feedlens.streaming.decode import payload_text

# Projections, filters and predicates


def nullify_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Raw post rows with each column's placeholder value replaced by NULL."""
    return nullify(read_landed(spark, root, POSTS), PLACEHOLDERS)


def rename_column(spark: SparkSession, root: str) -> DataFrame:
    """Raw post rows with the key ``index`` renamed to ``ind``."""
    return read_landed(spark, root, POSTS).withColumnRenamed("index", "ind")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw geo rows with coordinates packed and their two inputs dropped."""
    geo = read_landed(spark, root, GEO)
    return geo.withColumn("coordinates", coordinates("latitude", "longitude")) \
        .drop("latitude", "longitude")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw post rows projected to the cleaned column order (drops ``downloaded``)."""
    cols = ["index" if c == "ind" else c for c in CLEAN_POST_COLUMNS]
    return read_landed(spark, root, POSTS).select(*cols)


def filter_range(spark: SparkSession, root: str, years: tuple[int, int] = (2018, 2022)
                 ) -> DataFrame:
    """Raw geo rows whose posting year lies in ``years`` (inclusive)."""
    use_utc(spark)
    first, last = years
    geo = read_landed(spark, root, GEO)
    return geo.where(F.year(parse_timestamp("timestamp")).between(first, last))


def bucket_age(spark: SparkSession, root: str) -> DataFrame:
    """Raw user rows with their age band."""
    return read_landed(spark, root, USERS).select("ind", "age", age_group("age").alias("age_group"))


# Busy countries and how many of their posts are videos: place the posts, count
# them, and keep the countries above the mean of all.
BUSY_COUNTRIES = """
WITH placed AS (
  SELECT geo.country, pin.is_image_or_video = 'video' AS is_video
  FROM pin JOIN geo USING (ind)
  WHERE geo.country IS NOT NULL
), totals AS (
  SELECT country, count(*) AS posts, count_if(is_video) AS videos FROM placed GROUP BY country
)
SELECT totals.* FROM totals WHERE posts > (SELECT avg(posts) FROM totals)
"""


def cte_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Countries with more posts than the average one, in SQL with chained CTEs over the views."""
    register_views(*(cleaned(spark, root, e) for e in (POSTS, GEO, USERS)))
    return spark.sql(BUSY_COUNTRIES)


# Scalar functions


def expand_count_suffix_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw follower-count texts and their suffix-expanded form."""
    posts = read_landed(spark, root, POSTS)
    return posts.select("follower_count", expand_count_suffix("follower_count").alias("expanded"))


def cast_count_int(spark: SparkSession, root: str) -> DataFrame:
    """Raw follower-count texts and the integer cleaning makes of them."""
    posts = read_landed(spark, root, POSTS)
    return posts.select("follower_count",
                        follower_count_to_int("follower_count").alias("follower_count_int"))


def strip_location_label(spark: SparkSession, root: str) -> DataFrame:
    """Raw save locations and the bare path."""
    posts = read_landed(spark, root, POSTS)
    return posts.select("save_location",
                        strip_text("save_location", SAVE_LOCATION_LABEL).alias("path"))


def concat_user_name(spark: SparkSession, root: str) -> DataFrame:
    """First and last names and the full user name (NULL if a part is NULL)."""
    users = read_landed(spark, root, USERS)
    return users.select("first_name", "last_name",
                        full_name("first_name", "last_name").alias("user_name"))


def pack_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Latitude, longitude and the packed pair."""
    geo = read_landed(spark, root, GEO)
    return geo.select("latitude", "longitude",
                      coordinates("latitude", "longitude").alias("coordinates"))


def parse_timestamp_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw posting-time texts and the parsed UTC time (NULL when invalid)."""
    use_utc(spark)
    geo = read_landed(spark, root, GEO)
    return geo.select(F.col("timestamp").alias("raw_value"),
                      parse_timestamp("timestamp").alias("parsed"))


def extract_year(spark: SparkSession, root: str) -> DataFrame:
    """Raw sign-up texts and the calendar year of the parsed time."""
    use_utc(spark)
    users = read_landed(spark, root, USERS)
    return users.select("date_joined",
                        F.year(parse_timestamp("date_joined")).alias("join_year"))


def format_timestamp_query(spark: SparkSession, root: str) -> DataFrame:
    """Parsed posting times written back as wire text (valid times round-trip)."""
    use_utc(spark)
    geo = read_landed(spark, root, GEO)
    return geo.select(F.col("timestamp").alias("raw_value"),
                      format_timestamp(parse_timestamp("timestamp")).alias("formatted"))


def decode_payload_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream rows with their payload bytes as text; transport columns dropped."""
    rows = read_stream_records(spark, root)
    return rows.select("sequence_number", "stream_name", payload_text("data").alias("payload"))


def parse_json(spark: SparkSession, root: str) -> DataFrame:
    """Geo stream payloads parsed against the raw geo schema into one struct."""
    rows = read_stream_records(spark, root).where(F.col("stream_name") == "socialfeed-geo")
    return rows.select("sequence_number",
                       F.from_json(F.col("data").cast("string"), RAW_GEO_SCHEMA).alias("record"))


def flatten_struct(spark: SparkSession, root: str) -> DataFrame:
    """The parsed geo payloads with the struct's fields promoted to columns."""
    return parse_json(spark, root).select("sequence_number", "record.*")


# Joins, aggregations, rankings


def join_posts_geo(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned post joined to every cleaned geo row of its key."""
    return with_geo(cleaned(spark, root, POSTS), cleaned(spark, root, GEO))


def join_posts_users(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned post joined to every cleaned user row of its key."""
    return with_users(cleaned(spark, root, POSTS), cleaned(spark, root, USERS))


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct raw post record (landing partition ignored)."""
    return distinct_records(read_landed(spark, root, POSTS), POSTS)


def _posts_geo(spark, root, *post_cols, geo_cols=("country",)):
    return with_geo(cleaned(spark, root, POSTS, ("ind", *post_cols)),
                    cleaned(spark, root, GEO, ("ind", *geo_cols)))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Per country: posts with a category (NULL categories count 0)."""
    return _posts_geo(spark, root, "category").groupBy("country") \
        .agg(F.count("category").alias("category_count"))


def group_max(spark: SparkSession, root: str) -> DataFrame:
    """Per country: the largest follower count (NULLs ignored)."""
    return _posts_geo(spark, root, "follower_count").groupBy("country") \
        .agg(F.max("follower_count").alias("max_follower_count"))


def group_median(spark: SparkSession, root: str) -> DataFrame:
    """Per country: the exact, interpolated median follower count."""
    return _posts_geo(spark, root, "follower_count").groupBy("country") \
        .agg(F.median("follower_count").alias("median_follower_count"))


def group_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (posting year, category): grouping by a computed expression."""
    rows = _posts_geo(spark, root, "category", geo_cols=("timestamp",))
    return rows.groupBy(F.year("timestamp").alias("post_year"), "category") \
        .agg(F.count("category").alias("category_count"))


def group_having(spark: SparkSession, root: str, years: tuple[int, int] = (2015, 2020)
                 ) -> DataFrame:
    """User rows per sign-up year, groups kept by a condition on the grouping key."""
    first, last = years
    users = cleaned(spark, root, USERS, ("date_joined",))
    grouped = users.groupBy(F.year("date_joined").alias("post_year")) \
        .agg(F.count("date_joined").alias("number_users_joined"))
    return grouped.where(F.col("post_year").between(first, last))


def top_per_group_query(spark: SparkSession, root: str) -> DataFrame:
    """The poster with the largest follower count per category (tie: smallest name)."""
    posts = cleaned(spark, root, POSTS, ("category", "poster_name", "follower_count"))
    maxima = posts.groupBy("category", "poster_name") \
        .agg(F.max("follower_count").alias("max_follower_count"))
    order = [F.desc_nulls_last("max_follower_count"), F.asc_nulls_last("poster_name")]
    return top_per_group(maxima, ["category"], order) \
        .select("category", "poster_name", "max_follower_count")


def top_overall_query(spark: SparkSession, root: str) -> DataFrame:
    """The single category with the most posts (tie: smallest category)."""
    posts = cleaned(spark, root, POSTS, ("category",))
    counts = posts.groupBy("category").agg(F.count("category").alias("category_count"))
    return top_overall(counts, [F.desc("category_count"), F.asc_nulls_last("category")])


# Query name -> function, for callers that look building blocks up by name.
BY_NAME = {
    "nullify_placeholders": nullify_placeholders,
    "rename_column": rename_column,
    "drop_columns": drop_columns,
    "project_columns": project_columns,
    "filter_range": filter_range,
    "bucket_age": bucket_age,
    "cte_subquery": cte_subquery,
    "expand_count_suffix": expand_count_suffix_query,
    "cast_count_int": cast_count_int,
    "strip_location_label": strip_location_label,
    "concat_user_name": concat_user_name,
    "pack_coordinates": pack_coordinates,
    "parse_timestamp": parse_timestamp_query,
    "extract_year": extract_year,
    "format_timestamp": format_timestamp_query,
    "decode_payload": decode_payload_query,
    "parse_json": parse_json,
    "flatten_struct": flatten_struct,
    "join_posts_geo": join_posts_geo,
    "join_posts_users": join_posts_users,
    "dedup_rows": dedup_rows,
    "group_count": group_count,
    "group_max": group_max,
    "group_median": group_median,
    "group_by_expression": group_by_expression,
    "group_having": group_having,
    "top_per_group": top_per_group_query,
    "top_overall": top_overall_query,
}
