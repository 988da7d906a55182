WITH posts AS (@_clean_posts), geo AS (@_clean_geo)
SELECT strftime(g."timestamp", '%Y-%m') AS month, COUNT(*) AS post_count,
       COUNT(DISTINCT p.poster_name) AS poster_count, MAX(p.follower_count) AS max_follower_count
FROM posts p JOIN geo g ON p.ind = g.ind
WHERE g."timestamp" IS NOT NULL
GROUP BY 1
