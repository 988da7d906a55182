"""Tag and text groupings over cleaned posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import normalise_text, tag_set


def tag_frequency(posts: DataFrame) -> DataFrame:
    """Posts carrying each tag, per category (a tag counts once per post)."""
    return (posts.where(F.col("tag_list").isNotNull())
            .select("category", F.explode(tag_set("tag_list")).alias("tag"))
            .groupBy("category", "tag")
            .agg(F.count(F.lit(1)).alias("post_count")))


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Posts carrying each unordered pair of distinct tags (tag_a < tag_b).

    Pairs come from each post's own sorted tag set, so the work per post is
    bounded by its own list; counting is a partial aggregation.
    """
    tags = F.array_sort(tag_set("tag_list"))
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.size(tags)),
                                       lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (posts.where(F.col("tag_list").isNotNull())
            .select(F.explode(pairs).alias("p"))
            .groupBy("p.tag_a", "p.tag_b")
            .agg(F.count(F.lit(1)).alias("pair_count")))


def repost_groups(posts: DataFrame) -> DataFrame:
    """Groups of two or more distinct posts with equal normalised title and description.

    Distinct (title, description, unique_id) triples are formed first with a
    partial aggregation, so repeated copies of a post never reach the group
    step; the sorted id list is the report's own output.
    """
    triples = (posts.where(F.col("title").isNotNull() & F.col("description").isNotNull()
                           & F.col("unique_id").isNotNull())
               .select(normalise_text("title").alias("norm_title"),
                       normalise_text("description").alias("norm_description"),
                       "unique_id")
               .distinct())
    groups = triples.groupBy("norm_title", "norm_description").agg(
        F.count(F.lit(1)).alias("posts"),
        F.array_sort(F.collect_list("unique_id")).alias("unique_ids"))
    return groups.where(F.col("posts") >= 2)
