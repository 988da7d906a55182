WITH cols AS (
  SELECT 'post_records' AS table_name, * FROM (VALUES
    ('index', 0, 0), ('unique_id', 1, 1), ('title', 2, 1), ('description', 3, 1), ('poster_name', 4, 1),
    ('follower_count', 5, 1), ('tag_list', 6, 1), ('is_image_or_video', 7, 1), ('image_src', 8, 1),
    ('downloaded', 9, 0), ('save_location', 10, 1), ('category', 11, 1), ('topic_partition', 12, 0))
    AS t(column_name, position, is_text)
  UNION ALL
  SELECT 'geo_records', * FROM (VALUES
    ('ind', 0, 0), ('timestamp', 1, 1), ('latitude', 2, 0), ('longitude', 3, 0), ('country', 4, 1),
    ('topic_partition', 5, 0)) AS t(column_name, position, is_text)
  UNION ALL
  SELECT 'user_records', * FROM (VALUES
    ('ind', 0, 0), ('first_name', 1, 1), ('last_name', 2, 1), ('age', 3, 0), ('date_joined', 4, 1),
    ('topic_partition', 5, 0)) AS t(column_name, position, is_text)
),
placeholders AS (
  SELECT * FROM (VALUES
    ('title', 'No Title Data Available'), ('description', 'No description available Story format'),
    ('poster_name', 'User Info Error'), ('follower_count', 'User Info Error'),
    ('tag_list', 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'), ('image_src', 'Image src error.')) AS t(column_name, text)
),
ps AS (SELECT CAST("index" AS VARCHAR) AS "index", unique_id, title, description, poster_name,
              follower_count, tag_list, is_image_or_video, image_src, CAST(downloaded AS VARCHAR) AS downloaded,
              save_location, category, CAST(topic_partition AS VARCHAR) AS topic_partition FROM post_records),
gs AS (SELECT CAST(ind AS VARCHAR) AS ind, "timestamp", CAST(latitude AS VARCHAR) AS latitude,
              CAST(longitude AS VARCHAR) AS longitude, country, CAST(topic_partition AS VARCHAR) AS topic_partition
       FROM geo_records),
us AS (SELECT CAST(ind AS VARCHAR) AS ind, first_name, last_name, CAST(age AS VARCHAR) AS age,
              date_joined, CAST(topic_partition AS VARCHAR) AS topic_partition FROM user_records),
long_form AS (
  SELECT 'post_records' AS table_name, column_name, value FROM ps UNPIVOT INCLUDE NULLS (value FOR column_name IN
    ("index", unique_id, title, description, poster_name, follower_count, tag_list, is_image_or_video, image_src,
     downloaded, save_location, category, topic_partition))
  UNION ALL
  SELECT 'geo_records', column_name, value FROM gs UNPIVOT INCLUDE NULLS (value FOR column_name IN
    (ind, "timestamp", latitude, longitude, country, topic_partition))
  UNION ALL
  SELECT 'user_records', column_name, value FROM us UNPIVOT INCLUDE NULLS (value FOR column_name IN
    (ind, first_name, last_name, age, date_joined, topic_partition))
),
stats AS (
  SELECT l.table_name, l.column_name, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE l.value IS NULL) AS null_count,
         COUNT(*) FILTER (WHERE l.value = '' AND c.is_text = 1) AS empty_count,
         COUNT(*) FILTER (WHERE l.value = p.text) AS placeholder_count,
         COUNT(DISTINCT l.value) AS distinct_count
  FROM long_form l
  JOIN cols c ON c.table_name = l.table_name AND c.column_name = l.column_name
  LEFT JOIN placeholders p ON p.column_name = l.column_name AND c.is_text = 1
  GROUP BY 1, 2)
SELECT c.table_name, c.column_name, COALESCE(s.rows, 0) AS rows, COALESCE(s.null_count, 0) AS null_count,
       COALESCE(s.empty_count, 0) AS empty_count, COALESCE(s.placeholder_count, 0) AS placeholder_count,
       COALESCE(s.distinct_count, 0) AS distinct_count
FROM cols c LEFT JOIN stats s ON s.table_name = c.table_name AND s.column_name = c.column_name
