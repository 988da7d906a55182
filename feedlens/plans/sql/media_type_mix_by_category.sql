WITH counts AS (
  SELECT category, is_image_or_video, COUNT(*) AS post_count
  FROM (@_clean_posts) AS p
  GROUP BY 1, 2)
SELECT category, is_image_or_video, post_count,
       post_count / SUM(post_count) OVER (PARTITION BY category) AS share
FROM counts
