"""Publish cleaned tables under fixed names for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

VIEW_NAMES = ("pin", "geo", "user")


def register_views(posts: DataFrame, geo: DataFrame, users: DataFrame,
                   names: tuple[str, str, str] = VIEW_NAMES) -> None:
    """Register the cleaned posts, geo and users as temporary views.

    The views are plans over the cleaned tables, so queries always see the
    cleaned rows, and Spark optimises each statement together with them.
    """
    for df, name in zip((posts, geo, users), names):
        df.createOrReplaceTempView(name)
