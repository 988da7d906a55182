"""Posts for outside analysts, with uploaders who could be singled out masked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = ("country", "age_group", "join_year")


def anonymised(posts: DataFrame, k: int = 5) -> DataFrame:
    """Category, media type, year and the uploader's traits for every row of ``posts``.

    posts: the joined posts, with places and uploaders. Rows with the same country,
    age band and sign-up year (NULL counts as a value) form a group. In a group with
    fewer than ``k`` distinct posts all three are NULL. Groups are formed once, before
    anything is masked.
    """
    rows = posts.select("ind", "category", "is_image_or_video", F.year("post_time").alias("post_year"),
                        "country", "age_group", F.year("date_joined").alias("join_year"))
    # Distinct posts first, combined within each task, so that a large group isn't gathered anywhere.
    groups = (rows.select("ind", *TRAITS).distinct().groupBy(*TRAITS).agg(F.count("ind").alias("posts"))
              .where(F.col("posts") >= k).select(*[F.col(t).alias(f"known_{t}") for t in TRAITS], F.lit(True).alias("known")))
    same = reduce(lambda a, b: a & b, (F.col(t).eqNullSafe(F.col(f"known_{t}")) for t in TRAITS))
    return rows.join(groups, same, "left").select(
        "category", "is_image_or_video", "post_year", *[F.when(F.col("known"), F.col(t)).alias(t) for t in TRAITS])
