WITH posts AS (@_clean_posts), geo AS (@_clean_geo)
SELECT g.country, MAX(p.follower_count) AS max_follower_count
FROM posts p JOIN geo g ON p.ind = g.ind
GROUP BY g.country
ORDER BY max_follower_count DESC NULLS LAST, g.country ASC NULLS LAST
LIMIT 1
