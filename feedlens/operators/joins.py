"""Joins of cleaned posts to their place and uploader.

All are inner equi-joins on the post key ``ind``: unmatched and NULL keys
drop out and repeated rows multiply. No broadcast hint is given: the three
tables grow together, so Spark picks a sort-merge join at scale, and adaptive
execution splits a skewed key's partition at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import age_group


def with_geo(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Each post joined to each geo row of its key."""
    return posts.join(geo, "ind", "inner")


def with_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each post joined to each user row of its key."""
    return posts.join(users, "ind", "inner")


ENRICHED_COLUMNS = (
    "ind", "unique_id", "title", "category", "poster_name", "follower_count",
    "is_image_or_video", "country", "coordinates", "post_time", "user_name", "age",
    "age_group", "date_joined",
)


def enrich(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """One wide row per (post, geo, user) row triple sharing a key."""
    joined = posts.join(geo, "ind", "inner").join(users, "ind", "inner")
    return joined.select(
        "ind", "unique_id", "title", "category", "poster_name", "follower_count",
        "is_image_or_video", "country", "coordinates",
        F.col("timestamp").alias("post_time"), "user_name", "age",
        age_group("age").alias("age_group"), "date_joined",
    )
