WITH users AS (@_clean_users)
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, COUNT(date_joined) AS number_users_joined
FROM users
WHERE year(date_joined) BETWEEN 2015 AND 2020
GROUP BY 1
