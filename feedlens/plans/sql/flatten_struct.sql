SELECT sequence_number,
       CASE WHEN json_type(t, '$.ind') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.ind') AS BIGINT) END AS ind,
       json_extract_string(t, '$.timestamp') AS "timestamp",
       CASE WHEN json_type(t, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(t, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(t, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(t, '$.longitude') AS DOUBLE) END AS longitude,
       json_extract_string(t, '$.country') AS country
FROM (SELECT sequence_number, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS t
      FROM (SELECT sequence_number, CASE WHEN json_valid(decode(data)) THEN decode(data) END AS j
            FROM stream_records WHERE stream_name = 'socialfeed-geo') AS v) AS o
