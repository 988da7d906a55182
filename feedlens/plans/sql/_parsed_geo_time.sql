SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS parsed
FROM geo_records
