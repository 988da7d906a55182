WITH posts AS (@_clean_posts), geo AS (@_clean_geo)
SELECT CAST(isodow(g."timestamp") AS INTEGER) AS weekday, CAST(hour(g."timestamp") AS INTEGER) AS hour,
       COUNT(*) AS post_count
FROM posts p JOIN geo g ON p.ind = g.ind
WHERE g."timestamp" IS NOT NULL
GROUP BY 1, 2
