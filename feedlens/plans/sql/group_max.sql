SELECT g.country, MAX(p.follower_count) AS max_follower_count
FROM (@_clean_posts) AS p JOIN (@_clean_geo) AS g ON p.ind = g.ind GROUP BY 1
