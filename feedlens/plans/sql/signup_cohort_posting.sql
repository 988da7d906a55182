SELECT CAST(year(date_joined) AS INTEGER) AS join_year, CAST(year(post_time) AS INTEGER) AS post_year,
       COUNT(*) AS post_count, COUNT(*) FILTER (WHERE post_time < date_joined) AS before_signup
FROM (@_posts_enriched) AS e
WHERE post_time IS NOT NULL AND date_joined IS NOT NULL
GROUP BY 1, 2
