SELECT 'geo_records' AS table_name, "timestamp" AS raw_value, COUNT(*) AS rows
FROM geo_records
WHERE "timestamp" IS NOT NULL
  AND (NOT regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       OR try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NULL)
GROUP BY 2
UNION ALL
SELECT 'user_records', date_joined, COUNT(*)
FROM user_records
WHERE date_joined IS NOT NULL
  AND (NOT regexp_full_match(date_joined, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       OR try_strptime(date_joined, '%Y-%m-%d %H:%M:%S') IS NULL)
GROUP BY 2
