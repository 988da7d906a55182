SELECT * FROM (@_posts_enriched) AS e
