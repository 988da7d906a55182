SELECT country, age_group, COUNT(*) AS post_count,
       CAST(quantile_cont(follower_count, 0.5) AS DOUBLE) AS median_follower_count
FROM (@_posts_enriched) AS e
GROUP BY 1, 2
