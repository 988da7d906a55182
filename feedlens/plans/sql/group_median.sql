SELECT g.country, CAST(quantile_cont(p.follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM (@_clean_posts) AS p JOIN (@_clean_geo) AS g ON p.ind = g.ind GROUP BY 1
