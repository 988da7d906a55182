WITH posts AS (@_clean_posts), users AS (@_clean_users),
counts AS (
  SELECT CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
              WHEN u.age BETWEEN 36 AND 50 THEN '36-50' WHEN u.age > 50 THEN '50+' END AS age_group,
         p.category, COUNT(p.category) AS category_count
  FROM posts p JOIN users u ON p.ind = u.ind
  GROUP BY 1, 2)
SELECT age_group, category, category_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY age_group ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
  FROM counts) AS r
WHERE rn = 1
