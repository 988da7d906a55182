WITH posts AS (@_clean_posts), geo AS (@_clean_geo),
rows_ AS (
  SELECT p.poster_name, g."timestamp" AS t, p.follower_count AS fc
  FROM posts p JOIN geo g ON p.ind = g.ind
  WHERE p.poster_name IS NOT NULL AND g."timestamp" IS NOT NULL AND p.follower_count IS NOT NULL),
agg AS (
  SELECT poster_name, MIN(t) AS first_time, MAX(t) AS last_time, COUNT(*) AS post_count
  FROM rows_ GROUP BY 1)
SELECT a.poster_name, a.first_time,
       (SELECT MIN(fc) FROM rows_ r WHERE r.poster_name = a.poster_name AND r.t = a.first_time) AS first_follower_count,
       a.last_time,
       (SELECT MAX(fc) FROM rows_ r WHERE r.poster_name = a.poster_name AND r.t = a.last_time) AS last_follower_count,
       CAST((SELECT MAX(fc) FROM rows_ r WHERE r.poster_name = a.poster_name AND r.t = a.last_time) AS BIGINT)
       - CAST((SELECT MIN(fc) FROM rows_ r WHERE r.poster_name = a.poster_name AND r.t = a.first_time) AS BIGINT) AS change,
       a.post_count
FROM agg a
