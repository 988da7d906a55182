WITH r AS (
  SELECT p.poster_name, g."timestamp" AS t
  FROM (@_clean_posts) AS p JOIN (@_clean_geo) AS g ON p.ind = g.ind
  WHERE p.poster_name IS NOT NULL AND g."timestamp" IS NOT NULL),
s AS (
  SELECT poster_name, t,
         CASE WHEN lag(t) OVER (PARTITION BY poster_name ORDER BY t) IS NULL
                OR t - lag(t) OVER (PARTITION BY poster_name ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM r),
k AS (SELECT poster_name, t, SUM(is_start) OVER (PARTITION BY poster_name ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT poster_name, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS post_count
FROM k GROUP BY poster_name, sid
