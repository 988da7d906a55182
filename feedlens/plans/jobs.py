"""Named queries over the tables under one root folder.

Every function takes ``(spark, root)``, reads the landed tables it needs
from ``root``, cleans them and returns the report as a lazy DataFrame.
Calendar fields are taken in UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import coordinates_problem, valid_coordinates
from feedlens.operators import quality as Q
from feedlens.operators import text as TX
from feedlens.operators.cleaning import clean_geo as _clean_geo
from feedlens.operators.cleaning import clean_posts as _clean_posts
from feedlens.operators.cleaning import clean_users as _clean_users
from feedlens.operators.cleaning import (
    clean_columns,
    clean_post_columns,
    distinct_records,
    record_columns,
)
from feedlens.operators.clustering import kmeans_hotspots
from feedlens.operators.joins import with_geo
from feedlens.operators.learning import category_classifier as learn_categories
from feedlens.operators.movements import location_jumps
from feedlens.operators.networks import repost_networks
from feedlens.operators.release import anonymised
from feedlens.operators.sampling import bernoulli_by_content, sample_by_key
from feedlens.operators.sessions import sessionize
from feedlens.operators.similarity import near_duplicates
from feedlens.plans import delivery as D
from feedlens.plans import reports as R
from feedlens.plans.erasure import MESSAGES, STREAMED, erase_underage
from feedlens.plans.history import make_up_runs, read_history
from feedlens.plans.views import register_views
from feedlens.schemas import (
    ENTITIES,
    GEO,
    LANDED_TABLES,
    POSTS,
    RAW_KEY,
    STREAM_NAMES,
    TOPIC_NAMES,
    USERS,
)
from feedlens.session import run_folder, use_utc
from feedlens.sources.encoding import to_keyed_records, to_topic_records
from feedlens.sources.tables import read_landed, read_stream_records, read_topic_messages
from feedlens.sources.topics import land_records, unwrap_messages


def cleaned(spark: SparkSession, root: str, entity: str, columns=None) -> DataFrame:
    """Cleaned records of ``entity``; only ``columns`` (in that order) when given.

    Reports ask for the columns they use, so deduplication shuffles a record
    digest and those fields instead of whole raw records.
    """
    use_utc(spark)
    raw = read_landed(spark, root, entity)
    if columns is None:
        return {POSTS: _clean_posts, GEO: _clean_geo, USERS: _clean_users}[entity](raw)
    return clean_columns(raw, entity, columns)


def _p(spark, root, *cols):
    return cleaned(spark, root, POSTS, cols)


def _g(spark, root, *cols):
    return cleaned(spark, root, GEO, cols)


def _u(spark, root, *cols):
    return cleaned(spark, root, USERS, cols)


ENRICH_POST_COLUMNS = ("ind", "unique_id", "title", "category", "poster_name", "follower_count",
                       "is_image_or_video")


def _pgu(spark, root):
    return (_p(spark, root, *ENRICH_POST_COLUMNS), cleaned(spark, root, GEO),
            cleaned(spark, root, USERS))


# Cleaned tables

def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw post records, cleaned."""
    return cleaned(spark, root, POSTS)


def clean_geo(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw geo records with packed coordinates and parsed time."""
    return cleaned(spark, root, GEO)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw user records with full name and parsed sign-up time."""
    return cleaned(spark, root, USERS)


# The nine daily reports

def top_category_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The most-posted category in each country."""
    return R.top_category_by_country(_p(spark, root, "ind", "category"),
                                     _g(spark, root, "ind", "country"))


def top_category_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The most-posted category per posting year, 2018 to 2022."""
    return R.top_category_by_year(_p(spark, root, "ind", "category"),
                                  _g(spark, root, "ind", "timestamp"))


def top_poster_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The poster with the largest follower count in each country."""
    return R.top_poster_by_country(_p(spark, root, "ind", "poster_name", "follower_count"),
                                   _g(spark, root, "ind", "country"))


def country_of_top_poster(spark: SparkSession, root: str) -> DataFrame:
    """The one country holding the largest follower count of any post."""
    return R.country_of_top_poster(_p(spark, root, "ind", "follower_count"),
                                   _g(spark, root, "ind", "country"))


def top_category_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """The most-posted category in each uploader age band."""
    return R.top_category_by_age_group(_p(spark, root, "ind", "category"),
                                       _u(spark, root, "ind", "age"))


def median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Exact median follower count per uploader age band."""
    return R.median_followers_by_age_group(_p(spark, root, "ind", "follower_count"),
                                           _u(spark, root, "ind", "age"))


def users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    """User rows per sign-up year, 2015 to 2020."""
    return R.users_joined_by_year(_u(spark, root, "date_joined"))


def median_followers_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact median follower count per uploader sign-up year."""
    return R.median_followers_by_join_year(_p(spark, root, "ind", "follower_count"),
                                           _u(spark, root, "ind", "date_joined"))


def median_followers_by_join_year_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Exact median follower count per age band and sign-up year."""
    return R.median_followers_by_join_year_age_group(
        _p(spark, root, "ind", "follower_count"), _u(spark, root, "ind", "age", "date_joined"))


# Further analyses

def top_category_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """The most-posted category per country and posting year."""
    return R.top_category_by_country_year(_p(spark, root, "ind", "category"),
                                          _g(spark, root, "ind", "country", "timestamp"))


def category_counts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (country, category) pair."""
    return R.category_counts_by_country(_p(spark, root, "ind", "category"),
                                        _g(spark, root, "ind", "country"))


def top3_categories_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The three most-posted categories of each country, ranked."""
    return R.top3_categories_by_country(_p(spark, root, "ind", "category"),
                                        _g(spark, root, "ind", "country"))


def category_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of a posting year's posts."""
    return R.category_share_by_year(_p(spark, root, "ind", "category"),
                                    _g(spark, root, "ind", "timestamp"))


def category_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each category's post count."""
    return R.category_trend_by_year(_p(spark, root, "ind", "category"),
                                    _g(spark, root, "ind", "timestamp"))


def posts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly posts, active posters and largest follower count."""
    return R.posts_by_month(_p(spark, root, "ind", "poster_name", "follower_count"),
                            _g(spark, root, "ind", "timestamp"))


def posting_hour_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Posts per ISO weekday and hour of day."""
    return R.posting_hour_by_weekday(_p(spark, root, "ind"), _g(spark, root, "ind", "timestamp"))


def median_followers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Posts and exact median follower count per country."""
    return R.median_followers_by_country(_p(spark, root, "ind", "follower_count"),
                                         _g(spark, root, "ind", "country"))


def poster_follower_change(spark: SparkSession, root: str) -> DataFrame:
    """Follower count at each poster's first and last dated post."""
    return R.poster_follower_change(_p(spark, root, "ind", "poster_name", "follower_count"),
                                    _g(spark, root, "ind", "timestamp"))


def approx_distinct_posters_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Posts and an HLL estimate of distinct posters per country."""
    return R.approx_distinct_posters_by_country(_p(spark, root, "ind", "poster_name"),
                                                _g(spark, root, "ind", "country"))


def approx_follower_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate follower-count quartiles and 99th percentile per country."""
    return R.approx_follower_quantiles_by_country(_p(spark, root, "ind", "follower_count"),
                                                  _g(spark, root, "ind", "country"))


def median_followers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Posts and exact median follower count per category."""
    return R.median_followers_by_category(_p(spark, root, "category", "follower_count"))


def top_posters_overall(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of the ten posters with the largest follower counts."""
    return R.top_posters_overall(_p(spark, root, "poster_name", "follower_count"))


def top_poster_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The poster with the largest follower count in each category."""
    return R.top_poster_by_category(_p(spark, root, "category", "poster_name", "follower_count"))


def poster_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts, distinct post keys and categories per poster."""
    return R.poster_post_counts(_p(spark, root, "poster_name", "ind", "category"))


def media_type_mix_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of each media type within each category."""
    return R.media_type_mix_by_category(_p(spark, root, "category", "is_image_or_video"))


def users_joined_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sign-up rows and distinct user names."""
    return R.users_joined_by_month(_u(spark, root, "date_joined", "user_name"))


def posts_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned post with its place, posting time and uploader."""
    return R.posts_enriched(*_pgu(spark, root))


def age_group_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Posts and exact median follower count per country and age band."""
    return R.age_group_by_country(*_pgu(spark, root))


def signup_cohort_posting(spark: SparkSession, root: str) -> DataFrame:
    """Posts per sign-up year and posting year, and how many precede sign-up."""
    return R.signup_cohort_posting(*_pgu(spark, root))


def account_age_at_post(spark: SparkSession, root: str) -> DataFrame:
    """Days from sign-up to posting per category."""
    return R.account_age_at_post(*_pgu(spark, root))


def approx_median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median follower count per age band."""
    return R.approx_median_followers_by_age_group(_p(spark, root, "ind", "follower_count"),
                                                  _u(spark, root, "ind", "age"))


# Data quality of the landed records

def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, empty strings, placeholders and distinct values per landed column."""
    parts = [Q.column_profile(read_landed(spark, root, e), LANDED_TABLES[e]) for e in ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Repetition in each landed table."""
    parts = [Q.duplicate_summary(read_landed(spark, root, e), LANDED_TABLES[e], RAW_KEY[e], e)
             for e in ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def conflicting_key_versions(spark: SparkSession, root: str) -> DataFrame:
    """Keys landed in several versions and the fields that differ."""
    parts = [Q.conflicting_versions(read_landed(spark, root, e), LANDED_TABLES[e], RAW_KEY[e])
             for e in ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys missing from at least one of the three landed tables."""
    keys = {f"in_{e}": read_landed(spark, root, e).select(F.col(RAW_KEY[e]).alias("ind"))
            for e in ENTITIES}
    return Q.orphan_keys(keys)


def follower_count_unparsed(spark: SparkSession, root: str) -> DataFrame:
    """Follower-count texts cleaning turns into NULL, with counts."""
    return Q.unparsed_follower_counts(read_landed(spark, root, POSTS))


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Time texts that do not parse, per table, with counts."""
    return Q.unparsed_times(read_landed(spark, root, GEO), "timestamp", LANDED_TABLES[GEO]) \
        .unionByName(Q.unparsed_times(read_landed(spark, root, USERS), "date_joined",
                                      LANDED_TABLES[USERS]))


def invalid_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned geo rows with missing or impossible coordinates."""
    geo = _g(spark, root, "ind", "country", "coordinates")
    problem = coordinates_problem("coordinates")
    return geo.select("ind", "country", "coordinates", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def geo_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Geo rows and distinct countries per ten-degree cell."""
    geo = _g(spark, root, "coordinates", "country").where(valid_coordinates("coordinates"))
    lat, lon = F.col("coordinates")[0], F.col("coordinates")[1]
    return (geo.groupBy((F.floor(lat / 10) * 10).cast("int").alias("cell_lat"),
                        (F.floor(lon / 10) * 10).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("geo_count"),
                 F.count_distinct("country").alias("country_count")))


# Deliveries on streams and topics

def stream_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered more than once per stream, and how late."""
    return D.stream_redeliveries(read_stream_records(spark, root))


def stream_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Rows, new and repeated payloads per stream and arrival hour."""
    use_utc(spark)
    return D.stream_arrival_lag(read_stream_records(spark, root))


def topic_message_resends(spark: SparkSession, root: str) -> DataFrame:
    """Producer messages sent more than once with identical bodies."""
    return D.topic_message_resends(read_topic_messages(spark, root))


def stream_payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per stream: rows per payload outcome and distinct valid records."""
    return D.stream_payload_validation(read_stream_records(spark, root))


def stream_quarantine_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Stream rows whose payload is not a valid record, with the reason."""
    return D.quarantined_rows(read_stream_records(spark, root))


# Tags, texts, sessions and samples

def tag_frequency_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Posts carrying each tag, per category."""
    return TX.tag_frequency(_p(spark, root, "category", "tag_list"))


def tag_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts carrying each pair of tags together."""
    return TX.tag_pairs(_p(spark, root, "tag_list"))


def repost_groups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts sharing a normalised title and description."""
    return TX.repost_groups(_p(spark, root, "title", "description", "unique_id"))


def poster_repost_networks(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that shared texts lead between, a sign of coordinated reposting."""
    return repost_networks(_p(spark, root, "poster_name", "title", "description"))


def poster_location_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Posts of one account from places too far apart for one traveller."""
    rows = with_geo(_p(spark, root, "ind", "poster_name"), _g(spark, root, "ind", "coordinates", "timestamp"))
    places = rows.where(F.col("poster_name").isNotNull() & F.col("timestamp").isNotNull() & valid_coordinates("coordinates"))
    return location_jumps(places.select("poster_name", F.col("timestamp").alias("time"),
                                        F.col("coordinates")[0].alias("latitude"), F.col("coordinates")[1].alias("longitude")))


def anonymised_release(spark: SparkSession, root: str) -> DataFrame:
    """The joined posts without names, keys, texts or coordinates; traits of few posts are masked."""
    return anonymised(posts_enriched(spark, root))


def daily_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The nine reports as of each date on which a message was sent, read back from their history."""
    use_utc(spark)
    history = run_folder(spark, "report-history")
    make_up_runs(read_topic_messages(spark, root), history)
    return read_history(spark, history)


def poster_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Posting sessions per poster, split by gaps over thirty minutes."""
    rows = with_geo(_p(spark, root, "ind", "poster_name"), _g(spark, root, "ind", "timestamp"))
    return sessionize(rows, "poster_name", "timestamp", gap_seconds=30 * 60)


def sample_aligned(spark: SparkSession, root: str, fraction: float = 0.1,
                   seed: int = 100) -> DataFrame:
    """A repeatable key sample keeping each key's post, geo and user rows together."""
    parts = []
    for e in ENTITIES:
        raw = read_landed(spark, root, e).select(F.col(RAW_KEY[e]).alias("ind"))
        parts.append(sample_by_key(raw, "ind", fraction, seed)
                     .groupBy("ind").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(e).alias("entity"), "ind", "rows"))
    return reduce(DataFrame.unionByName, parts)


def stratified_sample_by_category(spark: SparkSession, root: str, fraction: float = 0.05,
                                  seed: int = 7) -> DataFrame:
    """A repeatable sample of cleaned posts at one rate in every category."""
    use_utc(spark)
    # A record's fate depends only on its content, so every copy of it is
    # kept or dropped together: sample the raw rows first, then deduplicate
    # only the sample.
    raw = read_landed(spark, root, POSTS)
    kept = bernoulli_by_content(raw, record_columns(POSTS), fraction, seed)
    return clean_post_columns(distinct_records(kept, POSTS))


def sql_over_views(spark: SparkSession, root: str,
                   statement: str = "SELECT category, COUNT(*) AS n FROM pin GROUP BY category"
                   ) -> DataFrame:
    """Run SQL over the cleaned tables published as views pin, geo and user."""
    posts, geo, users = (cleaned(spark, root, e) for e in ENTITIES)
    register_views(posts, geo, users)
    return spark.sql(statement)


# Producer formats and landing

def encode_topic_records(spark: SparkSession, root: str,
                         topic: str = TOPIC_NAMES[POSTS]) -> DataFrame:
    """Every post record as a topic message."""
    raw = read_landed(spark, root, POSTS)
    return to_topic_records(raw, topic, record_columns(POSTS))


def encode_keyed_records(spark: SparkSession, root: str,
                         stream: str = STREAM_NAMES[GEO]) -> DataFrame:
    """Every geo record as a stream message keyed by its post key."""
    raw = read_landed(spark, root, GEO)
    return to_keyed_records(raw, stream, record_columns(GEO), key="ind")


def land_topic_messages(spark: SparkSession, root: str, landing: str | None = None,
                        partitions: int = 1) -> DataFrame:
    """Unwrap every producer message and land its records as JSON lines.

    Records land under ``<landing>/topics/<topic>/partition=<n>/`` (a new run
    folder under the checkpoint root when ``landing`` is not given); the
    returned rows say which message and position each record came from.
    """
    landing = landing or run_folder(spark, "landing")
    records = unwrap_messages(read_topic_messages(spark, root))
    land_records(records, landing, partitions=partitions)
    return records


# Learning

def geo_kmeans_hotspots(spark: SparkSession, root: str, k: int = 8, seed: int = 1) -> DataFrame:
    """k posting hotspots by k-means over valid coordinates."""
    geo = _g(spark, root, "coordinates").where(valid_coordinates("coordinates"))
    points = geo.select(F.col("coordinates")[0].alias("lat"), F.col("coordinates")[1].alias("lon"))
    return kmeans_hotspots(points, k=k, seed=seed)


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Holdout: labelled posts whose key is a multiple of 10 (never used in training)."""
    posts = _p(spark, root, "ind", "unique_id", "title", "description", "tag_list", "category")
    return learn_categories(posts, holdout=(F.col("ind") % 10 == 0))


def erase_underage_records(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each table and key are erased from copies of all tables, since an uploader is under 18."""
    use_utc(spark)
    run = run_folder(spark, "erasure")
    tables = {LANDED_TABLES[entity]: read_landed(spark, root, entity) for entity in ENTITIES}
    tables |= {STREAMED: read_stream_records(spark, root), MESSAGES: read_topic_messages(spark, root)}
    return erase_underage(tables, f"{run}/tables", f"{run}/erased-keys")


def near_duplicate_posts(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of post texts (title and description) similar but not equal."""
    return near_duplicates(_p(spark, root, "title", "description", "unique_id"),
                           threshold=threshold)
