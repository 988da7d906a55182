"""The streaming jobs over the consumed stream rows, run to the end of what is there.

Each job reads ``stream_records`` as a file stream with an ``availableNow``
trigger and returns its result table as a batch DataFrame. The session's
``spark.sql.shuffle.partitions`` sets the number of state partitions; a
checkpoint keeps the number it was started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import nullify_placeholder
from feedlens.operators.cleaning import CLEANERS, distinct_records, record_columns
from feedlens.schemas import (
    CLEAN_GEO_SCHEMA,
    CLEAN_POST_SCHEMA,
    CLEAN_USER_SCHEMA,
    ENTITIES,
    GEO,
    LANDED_TABLES,
    PLACEHOLDERS,
    POSTS,
    USERS,
)
from feedlens.session import run_folder, use_utc
from feedlens.sources.tables import read_landed, table_path
from feedlens.streaming import live, stateful, unified, versions
from feedlens.streaming.alerts import ALERT_SCHEMA, incomplete_posts
from feedlens.streaming.decode import decode_payload
from feedlens.streaming.ingest import (
    ingest_all,
    read_record_stream,
    rows_of,
    run_until_done,
    start_ingest,
    start_quarantine,
    start_table_ingest,
)

TRIGGER = {"availableNow": True}
CLEAN_SCHEMAS = {POSTS: CLEAN_POST_SCHEMA, GEO: CLEAN_GEO_SCHEMA, USERS: CLEAN_USER_SCHEMA}


def _new_run(spark: SparkSession, name: str) -> str:
    use_utc(spark)
    return run_folder(spark, name)


def _source(root: str) -> str:
    """The stream rows as a pattern, since a file stream doesn't take the path of a single file."""
    return table_path(root, "{stream_records}")


def _table(spark, path, entity) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMAS[entity]).parquet(path)


def _ingest(spark: SparkSession, root: str, entity: str) -> DataFrame:
    run = _new_run(spark, f"stream-ingest-{entity}")
    src = _source(root)
    q = start_ingest(read_record_stream(spark, src), entity, f"{run}/table", f"{run}/checkpoint",
                     trigger=TRIGGER)
    run_until_done([q])
    return _table(spark, f"{run}/table", entity)


def stream_ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, POSTS)


def stream_ingest_geo(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, GEO)


def stream_ingest_users(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, USERS)


def stream_quarantine_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine bad payloads to their own table while loading only valid rows."""
    run = _new_run(spark, "stream-quarantine")
    src = _source(root)
    queries = [start_quarantine(read_record_stream(spark, src), f"{run}/quarantine",
                                f"{run}/checkpoints/quarantine", trigger=TRIGGER)]
    for entity in ENTITIES:
        queries.append(start_ingest(read_record_stream(spark, src), entity, f"{run}/tables/{entity}",
                                    f"{run}/checkpoints/{entity}", trigger=TRIGGER,
                                    exclude_invalid=True))
    run_until_done(queries)
    return spark.read.schema("sequence_number long, stream_name string, reason string, "
                             "data_text string").parquet(f"{run}/quarantine")


def stream_table_sink(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the three named tables that the streams are appended to."""
    run = _new_run(spark, "stream-tables")
    src, suffix = _source(root), run[-12:]
    names = {entity: f"cleaned_{entity}_{suffix}" for entity in ENTITIES}
    run_until_done([start_table_ingest(read_record_stream(spark, src), entity, name,
                                       f"{run}/checkpoints/{entity}", trigger=TRIGGER,
                                       path=f"{run}/tables/{entity}") for entity, name in names.items()])
    counts = [spark.table(name).agg(F.lit(entity).alias("entity"), F.count(F.lit(1)).alias("row_count"))
              for entity, name in names.items()]
    return counts[0].union(counts[1]).union(counts[2])


def _decoded_posts(spark, src) -> DataFrame:
    rows = rows_of(read_record_stream(spark, src), POSTS)
    return decode_payload(rows, POSTS, keep=("sequence_number", "approximate_arrival_timestamp"))


def stream_dedup_within_watermark(spark: SparkSession, root: str,
                                  delay_seconds: int = 3600) -> DataFrame:
    run = _new_run(spark, "stream-dedup-delay")
    src = _source(root)
    kept = stateful.dedup_within_delay(
        _decoded_posts(spark, src), record_columns(POSTS), "approximate_arrival_timestamp",
        "sequence_number", delay_seconds, out_cols=("index",))
    out = kept.select("sequence_number", F.col("index").alias("ind"),
                      F.col("approximate_arrival_timestamp").alias("arrival"))
    q = (out.writeStream.format("parquet").outputMode("append")
         .option("path", f"{run}/table").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(**TRIGGER).start())
    run_until_done([q])
    return spark.read.schema("sequence_number long, ind long, arrival timestamp") \
        .parquet(f"{run}/table")


def stream_category_counts_by_arrival_hour(spark: SparkSession, root: str) -> DataFrame:
    run = _new_run(spark, "stream-hourly-categories")
    src = _source(root)
    decoded = _decoded_posts(spark, src).where(F.col("index").isNotNull()) \
        .withColumnRenamed("approximate_arrival_timestamp", "arrival")
    firsts = stateful.first_arrivals(decoded, record_columns(POSTS), "arrival",
                                     out_cols=("category",))
    q = live.start_category_counts_by_arrival_hour(firsts, run, f"{run}/checkpoint",
                                                   trigger=TRIGGER)
    run_until_done([q])
    return live.read_latest(spark, f"{run}/counts", live.HOUR_CATEGORY_SCHEMA)


def stream_trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-posted tags of every 24 hours, renewed each hour."""
    run = _new_run(spark, "stream-trending-tags")
    posts = _decoded_posts(spark, _source(root)).select(
        F.col("index").alias("ind"), nullify_placeholder("tag_list", PLACEHOLDERS["tag_list"]).alias("tag_list"),
        F.col("approximate_arrival_timestamp").alias("arrival"))
    run_until_done([live.start_trending_tags(posts, run, f"{run}/checkpoint", trigger=TRIGGER)])
    return live.read_latest(spark, f"{run}/report", "window_start timestamp, rank int, tag string, post_count long")


def stream_incomplete_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of which a record, geolocation or user record didn't follow within an hour."""
    run = _new_run(spark, "stream-incomplete-posts")
    path = _run_to_table(incomplete_posts(read_record_stream(spark, _source(root))), run)
    return spark.read.schema(ALERT_SCHEMA).parquet(path)


def unified_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The nine reports on landed and streamed records together, each record once."""
    run = _new_run(spark, "unified-refresh")
    landed = {e: unified.read_landed_stream(spark, table_path(root, f"{{{LANDED_TABLES[e]}}}"), e) for e in ENTITIES}
    names = {entity: f"unified_{entity}_{run[-12:]}" for entity in ENTITIES}
    return unified.unified_refresh(spark, landed, read_record_stream(spark, _source(root)), run, names)


def batch_stream_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What the cleaned landed records and the cleaned streams hold of each key."""
    parts = [unified.reconcile(CLEANERS[entity](read_landed(spark, root, entity)), _ingest(spark, root, entity))
             .select(F.lit(entity).alias("table_name"), "ind", "batch_rows", "stream_rows", "common_rows")
             for entity in ENTITIES]
    return parts[0].union(parts[1]).union(parts[2])


def record_version_history(spark: SparkSession, root: str) -> DataFrame:
    """The period of validity of every version of each streamed record."""
    run = _new_run(spark, "record-versions")
    src = _source(root)
    run_until_done([versions.start_version_log(read_record_stream(spark, src), entity, f"{run}/{entity}", TRIGGER)
                    for entity in ENTITIES])
    parts = [versions.write_periods(spark, entity, f"{run}/{entity}")
             .select(F.lit(entity).alias("table_name"), "ind", "sequence_number", "valid_from", "valid_to")
             for entity in ENTITIES]
    return parts[0].union(parts[1]).union(parts[2])


def _ingest_posts_geo(spark, root, run):
    src = _source(root)
    run_until_done(ingest_all(spark, src, f"{run}/tables", f"{run}/checkpoints",
                              trigger=TRIGGER, entities=(POSTS, GEO)))
    return f"{run}/tables/{POSTS}", f"{run}/tables/{GEO}"


def stream_join_posts_geo(spark: SparkSession, root: str) -> DataFrame:
    run = _new_run(spark, "stream-join")
    posts, geo = _ingest_posts_geo(spark, root, run)
    q = live.start_join_table(spark, posts, geo, f"{run}/joined", f"{run}/checkpoints/join",
                              trigger=TRIGGER)
    run_until_done([q])
    return spark.read.schema("ind long, category string, follower_count int, country string, "
                             "timestamp timestamp").parquet(f"{run}/joined")


def stream_top_category_by_country(spark: SparkSession, root: str) -> DataFrame:
    run = _new_run(spark, "stream-top-category")
    posts, geo = _ingest_posts_geo(spark, root, run)
    joined = live.join_posts_geo_stream(spark, posts, geo)
    q = live.start_top_category_by_country(joined, f"{run}/live", f"{run}/checkpoints/top",
                                           trigger=TRIGGER)
    run_until_done([q])
    return live.read_latest(spark, f"{run}/live/report", live.COUNTRY_CATEGORY_SCHEMA)


def stream_users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    run = _new_run(spark, "stream-users-by-year")
    src = _source(root)
    run_until_done(ingest_all(spark, src, f"{run}/tables", f"{run}/checkpoints",
                              trigger=TRIGGER, entities=(USERS,)))
    q = live.start_users_joined_by_year(spark, f"{run}/tables/{USERS}", f"{run}/live",
                                        f"{run}/checkpoints/by_year", trigger=TRIGGER)
    run_until_done([q])
    return live.read_latest(spark, f"{run}/live/counts", live.USERS_BY_YEAR_SCHEMA)


def _run_to_table(df: DataFrame, run: str) -> str:
    q = (df.writeStream.format("parquet").outputMode("append")
         .option("path", f"{run}/table").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(**TRIGGER).start())
    run_until_done([q])
    return f"{run}/table"


def stream_source(spark: SparkSession, root: str) -> DataFrame:
    """Every stream row, read as a stream from the earliest one."""
    run = _new_run(spark, "stream-source")
    src = _source(root)
    path = _run_to_table(read_record_stream(spark, src), run)
    return spark.read.schema(read_record_stream(spark, src).schema).parquet(path)


def stream_decode_json(spark: SparkSession, root: str) -> DataFrame:
    """Post stream payloads decoded into typed record fields, per stream row."""
    run = _new_run(spark, "stream-decode")
    src = _source(root)
    decoded = decode_payload(rows_of(read_record_stream(spark, src), POSTS), POSTS,
                             keep=("sequence_number",))
    path = _run_to_table(decoded, run)
    return spark.read.parquet(path)


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct decoded post records over the whole stream, before cleaning."""
    run = _new_run(spark, "stream-dedup")
    src = _source(root)
    distinct = distinct_records(decode_payload(rows_of(read_record_stream(spark, src), POSTS), POSTS),
                                POSTS)
    path = _run_to_table(distinct, run)
    return spark.read.parquet(path)


def stream_posts_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The three ingests, then the live three-way join appended to a table."""
    run = _new_run(spark, "stream-enriched")
    src = _source(root)
    run_until_done(ingest_all(spark, src, f"{run}/tables", f"{run}/checkpoints",
                              trigger=TRIGGER))
    joined = live.enrich_streams(spark, f"{run}/tables/{POSTS}", f"{run}/tables/{GEO}",
                                 f"{run}/tables/{USERS}")
    path = _run_to_table(joined, f"{run}/enriched")
    return spark.read.parquet(path)
