WITH posts AS (@_clean_posts), users AS (@_clean_users)
SELECT CAST(year(u.date_joined) AS INTEGER) AS post_year,
       CAST(quantile_cont(p.follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM posts p JOIN users u ON p.ind = u.ind
WHERE year(u.date_joined) BETWEEN 2015 AND 2020
GROUP BY 1
