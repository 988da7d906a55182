"""DuckDB statements stating what the payload checks return.

The reason rule is written once per stream from the JSON value types of each
field ('malformed', 'bad_key', 'bad_field', or NULL when valid).
"""

from __future__ import annotations

from feedlens.schemas import RAW_KEY, RAW_SCHEMAS, STREAM_NAMES

_TEXT = "CASE WHEN json_valid(decode(data)) THEN decode(data) END"


def _fits(field: str, kind: str) -> str:
    t = f"json_type(j, '$.{field}')"
    if kind == "bigint":
        return (f"({t} IN ('BIGINT', 'UBIGINT') "
                f"AND TRY_CAST(json_extract_string(j, '$.{field}') AS BIGINT) IS NOT NULL)")
    if kind == "double":
        return f"({t} IN ('DOUBLE', 'BIGINT', 'UBIGINT'))"
    return f"({t} NOT IN ('OBJECT', 'ARRAY'))"


def reason_case(entity: str) -> str:
    key = RAW_KEY[entity]
    bad = []
    for f in RAW_SCHEMAS[entity].fields:
        if f.name == key:
            continue
        kind = f.dataType.simpleString()
        t = f"json_type(j, '$.{f.name}')"
        bad.append(f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT {_fits(f.name, kind)})")
    return (f"CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' "
            f"WHEN json_type(j, '$.{key}') IS NULL OR NOT {_fits(key, 'bigint')} THEN 'bad_key' "
            f"WHEN {' OR '.join(bad)} THEN 'bad_field' END")


def _decoded_struct(entity: str) -> str:
    parts = []
    for f in RAW_SCHEMAS[entity].fields:
        kind = f.dataType.simpleString()
        t = f"json_type(j, '$.{f.name}')"
        if kind == "bigint":
            v = (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
                 f"THEN TRY_CAST(json_extract_string(j, '$.{f.name}') AS BIGINT) END")
        elif kind == "double":
            v = (f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                 f"THEN CAST(json_extract_string(j, '$.{f.name}') AS DOUBLE) END")
        else:
            v = f"json_extract_string(j, '$.{f.name}')"
        parts.append(f"'{f.name}': {v}")
    return "{" + ", ".join(parts) + "}"


def _classified() -> str:
    reason = "CASE " + " ".join(
        f"WHEN stream_name = '{name}' THEN ({reason_case(e)})" for e, name in STREAM_NAMES.items()
    ) + " END"
    record = "CASE " + " ".join(
        f"WHEN stream_name = '{name}' THEN CAST({_decoded_struct(e)} AS VARCHAR)"
        for e, name in STREAM_NAMES.items()) + " END"
    return (f"SELECT sequence_number, stream_name, {reason} AS reason, decode(data) AS data_text, "
            f"{record} AS record FROM (SELECT *, {_TEXT} AS j FROM stream_records) AS s")


STREAM_PAYLOAD_VALIDATION_SQL = f"""
SELECT stream_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE reason IS NULL) AS valid,
       COUNT(*) FILTER (WHERE reason = 'malformed') AS malformed,
       COUNT(*) FILTER (WHERE reason = 'bad_key') AS bad_key,
       COUNT(*) FILTER (WHERE reason = 'bad_field') AS bad_field,
       COUNT(DISTINCT record) FILTER (WHERE reason IS NULL) AS distinct_valid_records
FROM ({_classified()}) AS c
GROUP BY stream_name
"""

STREAM_QUARANTINE_SQL = f"""
SELECT sequence_number, stream_name, reason, data_text
FROM ({_classified()}) AS c
WHERE reason IS NOT NULL
  AND stream_name IN ({', '.join(f"'{n}'" for n in STREAM_NAMES.values())})
"""
