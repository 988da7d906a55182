SELECT category, COUNT(*) AS post_count,
       CAST(quantile_cont(follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM (@_clean_posts) AS p
GROUP BY 1
