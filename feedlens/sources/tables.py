"""Readers for tables kept as Parquet under one root folder.

The landed record tables (``post_records``, ``geo_records``,
``user_records``), the consumed stream rows (``stream_records``) and the
producer messages (``topic_messages``) each live in ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import LANDED_TABLES
from feedlens.session import run_folder


# A stream over files skips files older than this; arriving late must not lose rows.
KEEP_LATE_FILES = {"latestFirst": "false", "maxFileAge": "36500d"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table by name; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_landed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Landed raw records of ``entity`` ('posts', 'geo' or 'users')."""
    return read_table(spark, root, LANDED_TABLES[entity])


def read_stream_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_records")


def read_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts lineage with a table that survives the loss of any executor, and
    keeps a result that several later steps read from being computed again.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
