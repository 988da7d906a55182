"""The daily refresh: landed JSON records -> cleaned tables -> the nine reports.

``batch_refresh`` recomputes everything from all landed files. It cleans each
entity once, writes the cleaned tables, and computes the reports from the
written tables (so they read only the columns they need). Every output is
overwritten, so a retried or repeated run leaves the same tables.

``incremental_refresh`` treats the landing folders as file streams: the
checkpoint remembers which files were processed, and each run appends only
records never merged before (state holds one digest per distinct record),
then recomputes the reports from the merged tables. Re-landed files and
reruns add nothing.

Run from a scheduler with ``python -m feedlens.plans.batch --landing ...
--out ...`` (add ``--incremental --checkpoints ...`` for the incremental
form); a failed run can simply be retried.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.operators.cleaning import CLEANERS
from feedlens.plans import reports as R
from feedlens.schemas import (
    CLEAN_GEO_SCHEMA,
    CLEAN_POST_SCHEMA,
    CLEAN_USER_SCHEMA,
    ENTITIES,
    GEO,
    POSTS,
    RAW_SCHEMAS,
    TOPIC_NAMES,
    USERS,
)
from feedlens.session import build_session, path_exists, use_utc
from feedlens.sources.tables import KEEP_LATE_FILES
from feedlens.sources.topics import PARTITION_COLUMN, read_topic, topic_path

CLEAN_TABLES = {POSTS: "clean_posts", GEO: "clean_geo", USERS: "clean_users"}
CLEAN_SCHEMAS = {POSTS: CLEAN_POST_SCHEMA, GEO: CLEAN_GEO_SCHEMA, USERS: CLEAN_USER_SCHEMA}

# Each report from the posts-geo rows (pg), the posts-users rows (pu) or users (u).
REPORTS = {
    "top_category_by_country": lambda pg, pu, u: R.top_category_by_country_from(pg),
    "top_category_by_year": lambda pg, pu, u: R.top_category_by_year_from(pg),
    "top_poster_by_country": lambda pg, pu, u: R.top_poster_by_country_from(pg),
    "country_of_top_poster": lambda pg, pu, u: R.country_of_top_poster_from(pg),
    "top_category_by_age_group": lambda pg, pu, u: R.top_category_by_age_group_from(pu),
    "median_followers_by_age_group": lambda pg, pu, u: R.median_followers_by_age_group_from(pu),
    "users_joined_by_year": lambda pg, pu, u: R.users_joined_by_year(u),
    "median_followers_by_join_year": lambda pg, pu, u: R.median_followers_by_join_year_from(pu),
    "median_followers_by_join_year_age_group":
        lambda pg, pu, u: R.median_followers_by_join_year_age_group_from(pu),
}


def _raw_topic(spark: SparkSession, landing: str, entity: str) -> DataFrame:
    schema = RAW_SCHEMAS[entity]
    if not path_exists(spark, topic_path(landing, TOPIC_NAMES[entity])):
        return spark.createDataFrame([], schema)
    return read_topic(spark, landing, TOPIC_NAMES[entity], schema)


def _table_name(prefix: str, entity: str) -> str:
    return f"{prefix}{CLEAN_TABLES[entity]}"


def _write_clean(df: DataFrame, out: str, entity: str, buckets: int | None,
                 prefix: str) -> str:
    """Write one cleaned table; bucketed by ``ind`` into a catalog table when asked."""
    path = f"{out}/{CLEAN_TABLES[entity]}"
    if buckets:
        (df.write.mode("overwrite").bucketBy(buckets, "ind").sortBy("ind")
         .option("path", path).saveAsTable(_table_name(prefix, entity)))
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def _read_clean(spark: SparkSession, out: str, entity: str, buckets: int | None = None,
                prefix: str = "") -> DataFrame:
    if buckets:
        return spark.table(_table_name(prefix, entity))
    return spark.read.schema(CLEAN_SCHEMAS[entity]).parquet(f"{out}/{CLEAN_TABLES[entity]}")


def write_reports(spark: SparkSession, out: str, buckets: int | None = None,
                  prefix: str = "") -> dict[str, str]:
    """Compute the nine reports from the cleaned tables under ``out`` and overwrite them.

    Posts are joined to geo and to users once each; the two narrow joined
    tables are written under ``<out>/joined/`` and every report reads them,
    so the big joins run twice per refresh instead of eight times. When the
    cleaned tables are bucketed by ``ind`` (same bucket count), those two
    joins need no shuffle at all. The top poster's country is found among the
    top posters of all countries, without reading the joined rows again.
    """
    posts, geo, users = (_read_clean(spark, out, e, buckets, prefix) for e in ENTITIES)

    def written(name: str, df: DataFrame, **options) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}", **options)
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    pg = written("joined/posts_geo", R.posts_geo_rows(posts, geo), compression="zstd")
    pu = written("joined/posts_users", R.posts_users_rows(posts, users), compression="zstd")
    paths, reports = {}, {}
    for name, build in REPORTS.items():
        posters = pg
        if name == "country_of_top_poster":
            posters = reports["top_poster_by_country"].withColumnRenamed("max_follower_count", "follower_count")
        reports[name] = written(name, build(posters, pu, users))
        paths[name] = f"{out}/{name}"
    return paths


def _summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def batch_refresh(spark: SparkSession, landing: str, out: str, buckets: int | None = None,
                  table_prefix: str = "") -> DataFrame:
    """Full refresh; returns one row per written table with its row count.

    With ``buckets`` the cleaned tables are also registered in the session
    catalog (as ``<table_prefix>clean_posts`` etc.), bucketed and sorted by
    ``ind``, so every later join on the post key reads co-located buckets.
    """
    use_utc(spark)
    paths = {}
    for entity in ENTITIES:
        cleaned = CLEANERS[entity](_raw_topic(spark, landing, entity))
        paths[CLEAN_TABLES[entity]] = _write_clean(cleaned, out, entity, buckets, table_prefix)
    paths.update(write_reports(spark, out, buckets, table_prefix))
    return _summary(spark, paths)


def incremental_refresh(spark: SparkSession, landing: str, out: str, checkpoints: str,
                        table_names: dict[str, str] | None = None) -> DataFrame:
    """Merge newly landed distinct records into the cleaned tables, then refresh reports.

    Returns one row per cleaned table: its row count and the rows this run added.
    """
    use_utc(spark)
    names = table_names or {POSTS: "posts", GEO: "geo", USERS: "users"}
    before = {e: _count(spark, out, e) for e in ENTITIES}
    queries = []
    for entity in ENTITIES:
        folder = topic_path(landing, TOPIC_NAMES[entity])
        schema = T.StructType(list(RAW_SCHEMAS[entity].fields)
                              + [T.StructField(PARTITION_COLUMN, T.IntegerType())])
        if not path_exists(spark, folder):
            continue
        stream = spark.readStream.schema(schema).options(**KEEP_LATE_FILES).json(folder)
        merged = CLEANERS[entity](stream.drop(PARTITION_COLUMN))
        queries.append(merged.writeStream.format("parquet").outputMode("append").option("compression", "zstd")
                       .option("path", f"{out}/{CLEAN_TABLES[entity]}")
                       .option("checkpointLocation", f"{checkpoints}/{entity}")
                       .trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    for entity in ENTITIES:
        path = f"{out}/{CLEAN_TABLES[entity]}"
        if not path_exists(spark, path):
            spark.createDataFrame([], CLEAN_SCHEMAS[entity]).write.mode("overwrite").parquet(path)
    write_reports(spark, out)
    rows = []
    for entity in ENTITIES:
        after = _count(spark, out, entity)
        rows.append((names[entity], after, after - before[entity]))
    return spark.createDataFrame(
        rows, "table_name string, row_count long, rows_added_last_round long")


def _count(spark: SparkSession, out: str, entity: str) -> int:
    return _read_clean(spark, out, entity).count() if path_exists(spark, f"{out}/{CLEAN_TABLES[entity]}") else 0


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh cleaned tables and daily reports.")
    parser.add_argument("--landing", required=True, help="folder holding topics/<topic>/")
    parser.add_argument("--out", required=True, help="folder for cleaned tables and reports")
    parser.add_argument("--incremental", action="store_true")
    parser.add_argument("--checkpoints", help="checkpoint folder for --incremental")
    parser.add_argument("--buckets", type=int, help="bucket the cleaned tables by ind")
    parser.add_argument("--table-prefix", default="", help="catalog name prefix with --buckets")
    args = parser.parse_args(argv)
    spark = build_session("feedlens-refresh")
    if args.incremental:
        if not args.checkpoints:
            parser.error("--incremental needs --checkpoints")
        summary = incremental_refresh(spark, args.landing, args.out, args.checkpoints)
    else:
        summary = batch_refresh(spark, args.landing, args.out, args.buckets, args.table_prefix)
    for row in summary.collect():
        print(row.asDict())


if __name__ == "__main__":
    main()
