"""Deduplicate and clean raw records; the same code serves batch and streams.

Deduplication runs on whole raw records before anything is cleaned, so two
records that differ only in a field cleaning drops (``downloaded``) both
survive and look identical afterwards. The landing partition is not part of
a record and is dropped first, so a record landed in two partitions is kept
once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import (
    coordinates,
    follower_count_to_int,
    full_name,
    nullify_placeholder,
    parse_timestamp,
    record_digest,
    strip_text,
)
from feedlens.schemas import (
    GEO,
    LANDING_COLUMN,
    PLACEHOLDERS,
    POSTS,
    RAW_SCHEMAS,
    SAVE_LOCATION_LABEL,
    USERS,
)

DIGEST_COLUMN = "_record_digest"
_FIRST_COLUMN = "_first_of_its_kind"


def record_columns(entity: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[entity].fields]


def record_key(entity: str):
    """Digest of a whole raw record of ``entity`` (see ``record_digest``)."""
    doubles = tuple(f.name for f in RAW_SCHEMAS[entity].fields
                    if f.dataType.typeName() == "double")
    return record_digest(*record_columns(entity), doubles=doubles)


def drop_landing(df: DataFrame) -> DataFrame:
    """Remove the landing-partition column if present (it is not record data)."""
    return df.drop(LANDING_COLUMN) if LANDING_COLUMN in df.columns else df


@F.pandas_udf(T.BooleanType())
def first_of_its_kind(digests: pd.Series) -> pd.Series:
    """Whether a digest hasn't come before in the same batch of rows."""
    return ~digests.duplicated()


def _with_digest(df: DataFrame, entity: str) -> DataFrame:
    """A stream's records with their digests, without most repeats.

    What came before depends on the batch, so the answer is a column declared as not
    deterministic. As a plain filter, Spark would move it below the digest, and decode
    and digest each record again above it.
    """
    return (df.withColumn(DIGEST_COLUMN, record_key(entity))
            .withColumn(_FIRST_COLUMN, first_of_its_kind.asNondeterministic()(DIGEST_COLUMN))
            .where(_FIRST_COLUMN).drop(_FIRST_COLUMN))


def distinct_records(df: DataFrame, entity: str) -> DataFrame:
    """One row per distinct raw record (all fields equal, NULLs equal).

    On a batch DataFrame this is a plain ``dropDuplicates``; Spark combines
    copies map-side before the shuffle, so a record repeated many times does
    not load one task. On a streaming DataFrame the state store keeps one
    32-byte digest per distinct record for the life of the stream, so a copy
    arriving in any later micro-batch is still dropped. Spark doesn't combine copies
    before a stream's shuffle, so most are dropped by their digests where they are
    read; else all malformed payloads, which are one record, would meet in one task.
    """
    cols = record_columns(entity)
    df = drop_landing(df).select(*cols)
    if df.isStreaming:
        return _with_digest(df, entity).dropDuplicates([DIGEST_COLUMN]).drop(DIGEST_COLUMN)
    return df.dropDuplicates()


def nullify(df: DataFrame, placeholders: dict[str, str]) -> DataFrame:
    """Replace each column's placeholder value by NULL, in one projection."""
    return df.withColumns({c: nullify_placeholder(c, v) for c, v in placeholders.items()
                           if c in df.columns})


def _post_exprs() -> dict:
    ph = PLACEHOLDERS
    return {
        "ind": (F.col("index"), ("index",)),
        "unique_id": (F.col("unique_id"), ("unique_id",)),
        "title": (nullify_placeholder("title", ph["title"]), ("title",)),
        "description": (nullify_placeholder("description", ph["description"]), ("description",)),
        "follower_count": (follower_count_to_int(
            nullify_placeholder("follower_count", ph["follower_count"])), ("follower_count",)),
        "poster_name": (nullify_placeholder("poster_name", ph["poster_name"]), ("poster_name",)),
        "tag_list": (nullify_placeholder("tag_list", ph["tag_list"]), ("tag_list",)),
        "is_image_or_video": (F.col("is_image_or_video"), ("is_image_or_video",)),
        "image_src": (nullify_placeholder("image_src", ph["image_src"]), ("image_src",)),
        "save_location": (strip_text("save_location", SAVE_LOCATION_LABEL), ("save_location",)),
        "category": (F.col("category"), ("category",)),
    }


def _geo_exprs() -> dict:
    return {
        "ind": (F.col("ind"), ("ind",)),
        "country": (F.col("country"), ("country",)),
        "coordinates": (coordinates("latitude", "longitude"), ("latitude", "longitude")),
        "timestamp": (parse_timestamp("timestamp"), ("timestamp",)),
    }


def _user_exprs() -> dict:
    return {
        "ind": (F.col("ind"), ("ind",)),
        "user_name": (full_name("first_name", "last_name"), ("first_name", "last_name")),
        "age": (F.col("age"), ("age",)),
        "date_joined": (parse_timestamp("date_joined"), ("date_joined",)),
    }


# Cleaned column -> (expression over raw fields, raw fields it reads), in
# the cleaned column order.
CLEAN_EXPRESSIONS = {POSTS: _post_exprs, GEO: _geo_exprs, USERS: _user_exprs}


def _clean_select(df: DataFrame, entity: str, columns=None) -> DataFrame:
    exprs = CLEAN_EXPRESSIONS[entity]()
    names = list(exprs) if columns is None else list(columns)
    return df.select(*[exprs[n][0].alias(n) for n in names])


def clean_post_columns(df: DataFrame) -> DataFrame:
    """Cleaning of already-distinct raw post records (no deduplication)."""
    return _clean_select(df, POSTS)


def _clean_distinct(raw: DataFrame, entity: str) -> DataFrame:
    """Every distinct raw record, cleaned.

    A stream is cleaned before repeats are looked for, by the digest of the raw record:
    so its shuffle carries the cleaned columns, which are shorter.
    """
    if not raw.isStreaming:
        return _clean_select(distinct_records(raw, entity), entity)
    exprs = CLEAN_EXPRESSIONS[entity]()
    return (_with_digest(drop_landing(raw), entity)
            .select(DIGEST_COLUMN, *[expr.alias(name) for name, (expr, _) in exprs.items()])
            .dropDuplicates([DIGEST_COLUMN]).drop(DIGEST_COLUMN))


def clean_posts(raw: DataFrame) -> DataFrame:
    """Distinct raw post records, cleaned.

    Placeholders become NULL, follower counts become integers, the save path
    loses its label, ``index`` becomes ``ind`` and ``downloaded`` is dropped.
    """
    return _clean_distinct(raw, POSTS)


def clean_geo(raw: DataFrame) -> DataFrame:
    """Distinct raw geo records with packed coordinates and a parsed time."""
    return _clean_distinct(raw, GEO)


def clean_users(raw: DataFrame) -> DataFrame:
    """Distinct raw user records with a full user name and a parsed sign-up time."""
    return _clean_distinct(raw, USERS)


def clean_columns(raw: DataFrame, entity: str, columns) -> DataFrame:
    """Some cleaned columns of every distinct raw record, in the order given.

    Gives the same rows as selecting ``columns`` from the full cleaning, but
    the deduplication shuffle carries only a 32-byte digest of each record
    plus the raw fields these columns read, not whole records. Records are
    told apart by the digest of all their fields, so two records that
    differ only in an unread field still give two rows.
    """
    exprs = CLEAN_EXPRESSIONS[entity]()
    needed = list(dict.fromkeys(f for name in columns for f in exprs[name][1]))
    distinct = (drop_landing(raw).select(record_key(entity).alias(DIGEST_COLUMN), *needed)
                .distinct())
    return _clean_select(distinct, entity, columns)


CLEANERS = {POSTS: clean_posts, GEO: clean_geo, USERS: clean_users}
