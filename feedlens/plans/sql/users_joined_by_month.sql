SELECT strftime(date_joined, '%Y-%m') AS month, COUNT(*) AS user_rows, COUNT(DISTINCT user_name) AS distinct_names
FROM (@_clean_users) AS u
WHERE date_joined IS NOT NULL
GROUP BY 1
