WITH posts AS (@_clean_posts), geo AS (@_clean_geo)
SELECT g.country, COUNT(*) AS post_count,
       CAST(quantile_cont(p.follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM posts p JOIN geo g ON p.ind = g.ind
GROUP BY 1
