WITH p AS (SELECT DISTINCT "index", unique_id, title, description, poster_name, follower_count, tag_list,
                           is_image_or_video, image_src, downloaded, save_location, category FROM post_records),
g AS (SELECT DISTINCT ind, "timestamp", latitude, longitude, country FROM geo_records),
u AS (SELECT DISTINCT ind, first_name, last_name, age, date_joined FROM user_records),
pk AS (
  SELECT 'post_records' AS table_name, "index" AS ind, COUNT(*) AS versions,
         list_filter([
           CASE WHEN COUNT(DISTINCT category) > 1 OR (COUNT(category) > 0 AND COUNT(category) < COUNT(*)) THEN 'category' END,
           CASE WHEN COUNT(DISTINCT description) > 1 OR (COUNT(description) > 0 AND COUNT(description) < COUNT(*)) THEN 'description' END,
           CASE WHEN COUNT(DISTINCT downloaded) > 1 OR (COUNT(downloaded) > 0 AND COUNT(downloaded) < COUNT(*)) THEN 'downloaded' END,
           CASE WHEN COUNT(DISTINCT follower_count) > 1 OR (COUNT(follower_count) > 0 AND COUNT(follower_count) < COUNT(*)) THEN 'follower_count' END,
           CASE WHEN COUNT(DISTINCT image_src) > 1 OR (COUNT(image_src) > 0 AND COUNT(image_src) < COUNT(*)) THEN 'image_src' END,
           CASE WHEN COUNT(DISTINCT is_image_or_video) > 1 OR (COUNT(is_image_or_video) > 0 AND COUNT(is_image_or_video) < COUNT(*)) THEN 'is_image_or_video' END,
           CASE WHEN COUNT(DISTINCT poster_name) > 1 OR (COUNT(poster_name) > 0 AND COUNT(poster_name) < COUNT(*)) THEN 'poster_name' END,
           CASE WHEN COUNT(DISTINCT save_location) > 1 OR (COUNT(save_location) > 0 AND COUNT(save_location) < COUNT(*)) THEN 'save_location' END,
           CASE WHEN COUNT(DISTINCT tag_list) > 1 OR (COUNT(tag_list) > 0 AND COUNT(tag_list) < COUNT(*)) THEN 'tag_list' END,
           CASE WHEN COUNT(DISTINCT title) > 1 OR (COUNT(title) > 0 AND COUNT(title) < COUNT(*)) THEN 'title' END,
           CASE WHEN COUNT(DISTINCT unique_id) > 1 OR (COUNT(unique_id) > 0 AND COUNT(unique_id) < COUNT(*)) THEN 'unique_id' END
         ], lambda x: x IS NOT NULL) AS differing_columns
  FROM p WHERE "index" IS NOT NULL GROUP BY "index" HAVING COUNT(*) >= 2),
gk AS (
  SELECT 'geo_records', ind, COUNT(*),
         list_filter([
           CASE WHEN COUNT(DISTINCT country) > 1 OR (COUNT(country) > 0 AND COUNT(country) < COUNT(*)) THEN 'country' END,
           CASE WHEN COUNT(DISTINCT latitude) > 1 OR (COUNT(latitude) > 0 AND COUNT(latitude) < COUNT(*)) THEN 'latitude' END,
           CASE WHEN COUNT(DISTINCT longitude) > 1 OR (COUNT(longitude) > 0 AND COUNT(longitude) < COUNT(*)) THEN 'longitude' END,
           CASE WHEN COUNT(DISTINCT "timestamp") > 1 OR (COUNT("timestamp") > 0 AND COUNT("timestamp") < COUNT(*)) THEN 'timestamp' END
         ], lambda x: x IS NOT NULL)
  FROM g WHERE ind IS NOT NULL GROUP BY ind HAVING COUNT(*) >= 2),
uk AS (
  SELECT 'user_records', ind, COUNT(*),
         list_filter([
           CASE WHEN COUNT(DISTINCT age) > 1 OR (COUNT(age) > 0 AND COUNT(age) < COUNT(*)) THEN 'age' END,
           CASE WHEN COUNT(DISTINCT date_joined) > 1 OR (COUNT(date_joined) > 0 AND COUNT(date_joined) < COUNT(*)) THEN 'date_joined' END,
           CASE WHEN COUNT(DISTINCT first_name) > 1 OR (COUNT(first_name) > 0 AND COUNT(first_name) < COUNT(*)) THEN 'first_name' END,
           CASE WHEN COUNT(DISTINCT last_name) > 1 OR (COUNT(last_name) > 0 AND COUNT(last_name) < COUNT(*)) THEN 'last_name' END
         ], lambda x: x IS NOT NULL)
  FROM u WHERE ind IS NOT NULL GROUP BY ind HAVING COUNT(*) >= 2)
SELECT * FROM pk UNION ALL SELECT * FROM gk UNION ALL SELECT * FROM uk
