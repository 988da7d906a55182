SELECT * FROM (@_clean_users) AS u
