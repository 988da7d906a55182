SELECT * FROM (@top_poster_by_category) AS r
