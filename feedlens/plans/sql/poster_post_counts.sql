SELECT poster_name, COUNT(*) AS post_count, COUNT(DISTINCT ind) AS distinct_posts,
       COUNT(DISTINCT category) AS category_count
FROM (@_clean_posts) AS p
WHERE poster_name IS NOT NULL
GROUP BY 1
