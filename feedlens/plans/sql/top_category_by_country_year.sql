WITH posts AS (@_clean_posts), geo AS (@_clean_geo),
counts AS (
  SELECT g.country, CAST(year(g."timestamp") AS INTEGER) AS post_year, p.category,
         COUNT(p.category) AS category_count
  FROM posts p JOIN geo g ON p.ind = g.ind
  GROUP BY 1, 2, 3)
SELECT country, post_year, category, category_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country, post_year
                               ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
  FROM counts) AS r
WHERE rn = 1
