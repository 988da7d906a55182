WITH posts AS (@_clean_posts), geo AS (@_clean_geo),
counts AS (
  SELECT CAST(year(g."timestamp") AS INTEGER) AS post_year, p.category, COUNT(*) AS post_count
  FROM posts p JOIN geo g ON p.ind = g.ind
  WHERE p.category IS NOT NULL AND g."timestamp" IS NOT NULL
  GROUP BY 1, 2)
SELECT post_year, category, post_count,
       post_count / SUM(post_count) OVER (PARTITION BY post_year) AS share
FROM counts
