SELECT * FROM (@_clean_posts) AS p
