WITH posts AS (@_clean_posts), geo AS (@_clean_geo),
counts AS (
  SELECT p.category, CAST(year(g."timestamp") AS INTEGER) AS post_year, COUNT(*) AS post_count
  FROM posts p JOIN geo g ON p.ind = g.ind
  WHERE p.category IS NOT NULL AND g."timestamp" IS NOT NULL
  GROUP BY 1, 2)
SELECT c.category, c.post_year, c.post_count,
       COALESCE(prev.post_count, 0) AS prev_year_count,
       c.post_count - COALESCE(prev.post_count, 0) AS change
FROM counts c
LEFT JOIN counts prev ON prev.category = c.category AND prev.post_year = c.post_year - 1
