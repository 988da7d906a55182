SELECT CAST(year(g."timestamp") AS INTEGER) AS post_year, p.category, COUNT(p.category) AS category_count
FROM (@_clean_posts) AS p JOIN (@_clean_geo) AS g ON p.ind = g.ind GROUP BY 1, 2
