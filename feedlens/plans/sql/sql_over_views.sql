SELECT category, COUNT(*) AS n FROM (@_clean_posts) AS pin GROUP BY category
