"""Decode and validate record payloads carried by stream rows.

A stream row's ``data`` holds the UTF-8 JSON of one bare record. Decoding
is permissive, as the ingest jobs need it: a field whose value does not fit
its type is NULL, and a payload that is not a JSON object gives a record
with every field NULL. Validation says why a payload is not a clean record,
using the JSON value types themselves (parsed as VARIANT), so the checks run
as built-in expressions on batch and streaming rows alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.schemas import RAW_KEY, RAW_SCHEMAS

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


def payload_text(data: Column | str = "data") -> Column:
    """Payload bytes as text, invalid UTF-8 sequences replaced."""
    data = F.col(data) if isinstance(data, str) else data
    return F.make_valid_utf8(data.cast("string"))


def decode_payload(df: DataFrame, entity: str, data: str = "data",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw record fields of each row, plus the ``keep`` columns."""
    schema = RAW_SCHEMAS[entity]
    parsed = F.from_json(F.col(data).cast("string"), schema)
    return df.select(*keep, parsed.alias("_record")) \
        .select(*keep, *[F.col(f"_record.{f.name}").alias(f.name) for f in schema.fields])


def _type_col(field: str) -> str:
    return f"_json_type_{field}"


def with_json_types(df: DataFrame, text: Column, entities) -> DataFrame:
    """Add the JSON value type of the payload and of each record field.

    The payload is parsed once (as VARIANT); each field's type is then a
    cheap lookup, so the checks stay small enough for code generation. The
    types come from a generator, one row for each row: Spark would copy plain
    columns into every filter on them, and parse the payload again for each copy.
    """
    fields = sorted({f.name for e in entities for f in RAW_SCHEMAS[e].fields})
    v = F.col("_payload")
    types = F.struct(F.schema_of_variant(v).alias("_json_type_top"),
                     *[F.schema_of_variant(F.variant_get(v, f"$.{f}", "variant")).alias(_type_col(f))
                       for f in fields])
    return (df.withColumn("_payload", F.try_parse_json(text))
            .select("*", F.inline(F.array(types))).drop("_payload"))


def drop_json_types(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_json_type_")])


def _is_integer(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES)


def _is_number(t: Column) -> Column:
    out = t.startswith(_NUMBER_PREFIXES[0])
    for p in _NUMBER_PREFIXES[1:]:
        out = out | t.startswith(p)
    return out


def payload_problem(entity: str) -> Column:
    """Why a payload is not a valid record of ``entity``; NULL when it is.

    Reads the columns added by :func:`with_json_types`.

    * 'malformed': the text is not one JSON object;
    * 'bad_key': the key field is missing, null or not a JSON integer;
    * 'bad_field': another present, non-null field does not fit its type
      (integer fields need a JSON integer, double fields a JSON number,
      string fields any scalar).
    """
    top = F.col("_json_type_top")
    key = RAW_KEY[entity]
    key_type = F.col(_type_col(key))
    bad = F.lit(False)
    for field in RAW_SCHEMAS[entity].fields:
        if field.name == key:
            continue
        t = F.col(_type_col(field.name))
        present = t.isNotNull() & (t != F.lit("VOID"))
        if isinstance(field.dataType, T.LongType):
            fits = _is_integer(t)
        elif isinstance(field.dataType, T.DoubleType):
            fits = _is_number(t)
        else:
            fits = ~(t.startswith("OBJECT") | t.startswith("ARRAY"))
        bad = bad | (present & ~fits)
    return (F.when(~F.coalesce(top.startswith("OBJECT"), F.lit(False)), F.lit("malformed"))
            .when(key_type.isNull() | ~_is_integer(key_type), F.lit("bad_key"))
            .when(bad, F.lit("bad_field")))
