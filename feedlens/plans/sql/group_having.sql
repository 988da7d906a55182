SELECT CAST(year(date_joined) AS INTEGER) AS post_year, COUNT(date_joined) AS number_users_joined
FROM (@_clean_users) AS u
GROUP BY year(date_joined)
HAVING year(date_joined) BETWEEN 2015 AND 2020
