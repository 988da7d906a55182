WITH posts AS (@_clean_posts), geo AS (@_clean_geo)
SELECT g.country, p.category, COUNT(p.category) AS category_count, COUNT(*) AS post_count
FROM posts p JOIN geo g ON p.ind = g.ind
GROUP BY 1, 2
