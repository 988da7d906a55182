WITH maxima AS (
  SELECT category, poster_name, MAX(follower_count) AS max_follower_count
  FROM (@_clean_posts) AS p
  GROUP BY 1, 2)
SELECT category, poster_name, max_follower_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category
                               ORDER BY max_follower_count DESC NULLS LAST, poster_name ASC NULLS LAST) AS rn
  FROM maxima) AS r
WHERE rn = 1
