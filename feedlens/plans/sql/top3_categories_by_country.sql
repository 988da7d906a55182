WITH posts AS (@_clean_posts), geo AS (@_clean_geo),
counts AS (
  SELECT g.country, p.category, COUNT(p.category) AS category_count
  FROM posts p JOIN geo g ON p.ind = g.ind
  GROUP BY 1, 2)
SELECT country, CAST(rn AS INTEGER) AS rank, category, category_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
  FROM counts) AS r
WHERE rn <= 3
