WITH d AS (
  SELECT category,
         CAST(floor((epoch(post_time) - epoch(date_joined)) / 86400.0) AS BIGINT) AS days
  FROM (@_posts_enriched) AS e
  WHERE post_time IS NOT NULL AND date_joined IS NOT NULL)
SELECT category, COUNT(*) AS post_count, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       COUNT(*) FILTER (WHERE days < 0) AS negative_count
FROM d
GROUP BY 1
