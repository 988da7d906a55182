WITH posts AS (@_clean_posts), users AS (@_clean_users)
SELECT CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
            WHEN u.age BETWEEN 36 AND 50 THEN '36-50' WHEN u.age > 50 THEN '50+' END AS age_group,
       CAST(quantile_cont(p.follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM posts p JOIN users u ON p.ind = u.ind
GROUP BY 1
