WITH posts AS (@_clean_posts), geo AS (@_clean_geo),
maxima AS (
  SELECT g.country, p.poster_name, MAX(p.follower_count) AS max_follower_count
  FROM posts p JOIN geo g ON p.ind = g.ind
  GROUP BY g.country, p.poster_name)
SELECT country, poster_name, max_follower_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country
                               ORDER BY max_follower_count DESC NULLS LAST, poster_name ASC NULLS LAST) AS rn
  FROM maxima) AS r
WHERE rn = 1
