SELECT category, COUNT(category) AS category_count
FROM (@_clean_posts) AS p
GROUP BY 1
ORDER BY category_count DESC, category ASC NULLS LAST
LIMIT 1
