SELECT * FROM (@_clean_geo) AS g
