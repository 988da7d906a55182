SELECT ind,
       country,
       [latitude, longitude] AS coordinates,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp"
FROM (SELECT DISTINCT ind, "timestamp", latitude, longitude, country FROM geo_records) AS d
