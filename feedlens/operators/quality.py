"""Data-quality checks on raw landed records.

These work on raw rows (no deduplication) or on distinct records, never on
a single table scan per column: each check is one pass with partial
aggregation, so cost grows linearly with the data and hot keys are combined
map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import follower_count_to_int, parse_timestamp
from feedlens.operators.cleaning import drop_landing, record_key
from feedlens.schemas import LANDING_COLUMN, PLACEHOLDERS


def column_profile(df: DataFrame, table_name: str,
                   placeholders: dict[str, str] = PLACEHOLDERS) -> DataFrame:
    """Rows, NULLs, empty strings, placeholders and distinct values per column.

    The table is unpivoted to (column, value) pairs and counted per distinct
    pair first, so one shuffle serves every column and repeated values are
    combined before it.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    string_cols = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    long_form = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
        for f in fields])).alias("p")).select("p.*")
    per_value = long_form.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    is_empty = F.col("value") == F.lit("")
    ph_match = F.lit(False)
    for name, text in placeholders.items():
        if name in string_cols:
            ph_match = ph_match | ((F.col("column_name") == name) & (F.col("value") == text))
    empty_match = F.col("column_name").isin(sorted(string_cols)) & is_empty if string_cols \
        else F.lit(False)
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(empty_match, F.col("n")).otherwise(0)).alias("empty_count"),
        F.sum(F.when(ph_match, F.col("n")).otherwise(0)).alias("placeholder_count"),
        F.count("value").alias("distinct_count"))
    # Every column gets a row, even for an empty table.
    names = spark.createDataFrame([(f.name, i) for i, f in enumerate(fields)],
                                  "column_name string, position int")
    out = names.join(stats, "column_name", "left")
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows", "null_count", "empty_count", "placeholder_count", "distinct_count")])


def duplicate_summary(df: DataFrame, table_name: str, key: str, entity: str) -> DataFrame:
    """How much repetition a landed table carries.

    raw_rows, distinct_records, distinct (non-NULL) keys, keys with two or
    more distinct records, and distinct records landed in more than one
    topic partition. Records are grouped by their digest (with the key and
    partition beside it), so the shuffle carries ~50 bytes per row rather
    than whole records.
    """
    records = df.select(record_key(entity).alias("_record"), key, LANDING_COLUMN) \
        .groupBy("_record", key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(LANDING_COLUMN).alias("partitions"))
    # NULL keys form one group here; they count as records but not as keys.
    per_key = records.groupBy(key).agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("partitions") > 1, 1)).alias("cross_partition"))
    is_key = F.col(key).isNotNull()
    totals = per_key.agg(
        F.sum("copies").alias("raw_rows"),
        F.sum("versions").alias("distinct_records"),
        F.count(F.when(is_key, 1)).alias("distinct_keys"),
        F.count(F.when(is_key & (F.col("versions") > 1), 1)).alias("keys_with_versions"),
        F.sum("cross_partition").alias("cross_partition_records"))
    return totals.select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("raw_rows", "distinct_records", "distinct_keys", "keys_with_versions",
                    "cross_partition_records")])


def conflicting_versions(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys with two or more distinct records and the fields that differ.

    A field differs when its values are not all equal across the versions
    (NULL equals NULL, NULL differs from any value). Per key this needs only
    min, max and counts per field, so a key with many versions is combined
    with partial aggregation rather than collected.
    """
    records = drop_landing(df).dropDuplicates()
    fields = [c for c in records.columns]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in fields:
        if c == key:
            continue
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
                 F.count(c).alias(f"n_{c}")]
    per_key = records.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs) \
        .where(F.col("versions") >= 2)
    flags = []
    for c in sorted(f for f in fields if f != key):
        differs = ((F.col(f"n_{c}") > 0) & (F.col(f"n_{c}") < F.col("versions"))) | \
                  (F.col(f"min_{c}") != F.col(f"max_{c}"))
        flags.append(F.when(differs, F.lit(c)))
    return per_key.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("long").alias("ind"),
        F.col("versions").cast("long"),
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("differing_columns"))


def orphan_keys(keys: dict[str, DataFrame]) -> DataFrame:
    """Keys present in at least one but not all of the given key sets.

    ``keys`` maps a flag name ('in_posts', ...) to a one-column DataFrame of
    keys named ``ind``. The sets are unioned with a flag each and reduced per
    key in one aggregation.
    """
    names = list(keys)
    tagged = [df.select(F.col("ind").cast("long").alias("ind"))
              .where(F.col("ind").isNotNull())
              .select("ind", *[F.lit(n == name).alias(n) for n in names])
              for name, df in keys.items()]
    union = reduce(DataFrame.unionByName, tagged)
    per_key = union.groupBy("ind").agg(*[F.max(n).alias(n) for n in names])
    all_present = reduce(lambda a, b: a & b, [F.col(n) for n in names])
    return per_key.where(~all_present)


def unparsed_follower_counts(posts_raw: DataFrame) -> DataFrame:
    """Follower-count texts that cleaning turns into NULL, with raw row counts."""
    fc = F.col("follower_count")
    return (posts_raw.where(fc.isNotNull() & (fc != F.lit(PLACEHOLDERS["follower_count"]))
                            & follower_count_to_int(fc).isNull())
            .groupBy(fc.alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unparsed_times(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Time texts that do not parse, with raw row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & parse_timestamp(c).isNull())
            .groupBy(c.alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "raw_value", "rows"))
