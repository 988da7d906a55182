WITH per AS (
  SELECT poster_name, MAX(follower_count) AS max_follower_count, COUNT(*) AS post_count
  FROM (@_clean_posts) AS p
  WHERE poster_name IS NOT NULL
  GROUP BY 1)
SELECT CAST(rn AS INTEGER) AS rank, poster_name, max_follower_count, post_count FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY max_follower_count DESC NULLS LAST, poster_name ASC) AS rn FROM per) AS r
WHERE rn <= 10
