WITH p AS (
  SELECT "index" AS k, COUNT(*) AS copies, COUNT(DISTINCT topic_partition) AS parts
  FROM post_records
  GROUP BY "index", unique_id, title, description, poster_name, follower_count, tag_list, is_image_or_video,
           image_src, downloaded, save_location, category),
g AS (
  SELECT ind AS k, COUNT(*) AS copies, COUNT(DISTINCT topic_partition) AS parts
  FROM geo_records GROUP BY ind, "timestamp", latitude, longitude, country),
u AS (
  SELECT ind AS k, COUNT(*) AS copies, COUNT(DISTINCT topic_partition) AS parts
  FROM user_records GROUP BY ind, first_name, last_name, age, date_joined),
r AS (
  SELECT 'post_records' AS table_name, * FROM p UNION ALL
  SELECT 'geo_records', * FROM g UNION ALL
  SELECT 'user_records', * FROM u),
keys AS (
  SELECT table_name, k, COUNT(*) AS versions FROM r WHERE k IS NOT NULL GROUP BY 1, 2),
names AS (SELECT * FROM (VALUES ('post_records'), ('geo_records'), ('user_records')) AS t(table_name))
SELECT n.table_name,
       COALESCE((SELECT SUM(copies) FROM r WHERE r.table_name = n.table_name), 0)::BIGINT AS raw_rows,
       (SELECT COUNT(*) FROM r WHERE r.table_name = n.table_name) AS distinct_records,
       (SELECT COUNT(*) FROM keys WHERE keys.table_name = n.table_name) AS distinct_keys,
       (SELECT COUNT(*) FROM keys WHERE keys.table_name = n.table_name AND versions > 1) AS keys_with_versions,
       (SELECT COUNT(*) FROM r WHERE r.table_name = n.table_name AND parts > 1) AS cross_partition_records
FROM names n
