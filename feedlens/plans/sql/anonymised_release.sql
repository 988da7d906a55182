WITH rows AS (
  SELECT ind, category, is_image_or_video, CAST(year(post_time) AS INTEGER) AS post_year,
         country, age_group, CAST(year(date_joined) AS INTEGER) AS join_year
  FROM (@_posts_enriched) AS e),
groups AS (
  SELECT country, age_group, join_year, COUNT(DISTINCT ind) >= 5 AS known
  FROM rows GROUP BY country, age_group, join_year)
SELECT r.category, r.is_image_or_video, r.post_year, CASE WHEN g.known THEN r.country END AS country,
       CASE WHEN g.known THEN r.age_group END AS age_group, CASE WHEN g.known THEN r.join_year END AS join_year
FROM rows r JOIN groups g ON r.country IS NOT DISTINCT FROM g.country
  AND r.age_group IS NOT DISTINCT FROM g.age_group AND r.join_year IS NOT DISTINCT FROM g.join_year
