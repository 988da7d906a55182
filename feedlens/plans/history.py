"""The nine daily reports as one long table, kept under the date of each run.

A run reads what had been sent by the end of its date and replaces that date's
partition of the history. So a run can be retried or made up for later without
doubling a row, and no run touches the dates before it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.cleaning import CLEANERS
from feedlens.plans import reports as R
from feedlens.plans.batch import REPORTS
from feedlens.schemas import ENTITIES, RAW_SCHEMAS, TOPIC_NAMES
from feedlens.session import path_exists
from feedlens.sources.tables import stored
from feedlens.sources.topics import unwrap_messages

LABELS = {"country": "string", "post_year": "int", "age_group": "string", "category": "string", "poster_name": "string"}
# Labels of each report's rows, and the column with its number.
REPORT_COLUMNS = {
    "top_category_by_country": ("country category", "category_count"),
    "top_category_by_year": ("post_year category", "category_count"),
    "top_poster_by_country": ("country poster_name", "max_follower_count"),
    "country_of_top_poster": ("country", "max_follower_count"),
    "top_category_by_age_group": ("age_group category", "category_count"),
    "median_followers_by_age_group": ("age_group", "median_follower_count"),
    "users_joined_by_year": ("post_year", "number_users_joined"),
    "median_followers_by_join_year": ("post_year", "median_follower_count"),
    "median_followers_by_join_year_age_group": ("age_group post_year", "median_follower_count"),
}
HISTORY_SCHEMA = "report string, country string, post_year int, age_group string, category string, " \
                 "poster_name string, value double, run_date date"


def report_rows(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """One row for each row of the nine reports: report, its labels (NULL where it has none) and value.

    Posts are joined to geo and to users once each; every report reads those two
    narrow tables.
    """
    joined = stored(R.posts_geo_rows(posts, geo), "posts-geo"), stored(R.posts_users_rows(posts, users), "posts-users")
    parts = []
    for name, (labels, value) in REPORT_COLUMNS.items():
        rows = REPORTS[name](*joined, users)
        parts.append(rows.select(
            F.lit(name).alias("report"),
            *[(F.col(label) if label in labels.split() else F.lit(None)).cast(kind).alias(label)
              for label, kind in LABELS.items()],
            F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.union, parts)


def sent_records(messages: DataFrame, entity: str) -> DataFrame:
    """Typed raw records of ``entity`` in producer messages, repeats included."""
    records = unwrap_messages(messages.where(F.col("topic") == TOPIC_NAMES[entity]))
    return records.select(F.from_json("record", RAW_SCHEMAS[entity]).alias("r")).select("r.*")


def add_daily_reports(messages: DataFrame, run_date: dt.date, history: str) -> None:
    """Compute the reports on all messages sent up to the end of ``run_date`` and store them under it."""
    sent = messages.where(F.col("sent_at") < F.lit(run_date + dt.timedelta(days=1)).cast("timestamp"))
    tables = (stored(CLEANERS[entity](sent_records(sent, entity)), f"sent-{entity}") for entity in ENTITIES)
    (report_rows(*tables).coalesce(1)  # some hundred rows
     .write.mode("overwrite").parquet(f"{history}/run_date={run_date.isoformat()}"))


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All stored runs: run_date, then the columns of the report rows."""
    if not path_exists(spark, history):
        return spark.createDataFrame([], HISTORY_SCHEMA).select("run_date", "report", *LABELS, "value")
    return spark.read.schema(HISTORY_SCHEMA).parquet(history).select("run_date", "report", *LABELS, "value")


def make_up_runs(messages: DataFrame, history: str) -> None:
    """Run the reports for every UTC date on which a message was sent."""
    dates = messages.select(F.to_date("sent_at").alias("day")).where("day IS NOT NULL").distinct().orderBy("day")
    for row in dates.collect():
        add_daily_reports(messages, row["day"], history)
