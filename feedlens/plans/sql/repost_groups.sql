WITH n AS (
  SELECT DISTINCT
         regexp_replace(regexp_replace(lower(title), '\s+', ' ', 'g'), '^ | $', '', 'g') AS norm_title,
         regexp_replace(regexp_replace(lower(description), '\s+', ' ', 'g'), '^ | $', '', 'g') AS norm_description,
         unique_id
  FROM (@_clean_posts) AS p
  WHERE title IS NOT NULL AND description IS NOT NULL AND unique_id IS NOT NULL)
SELECT norm_title, norm_description, COUNT(*) AS posts, list_sort(list(unique_id)) AS unique_ids
FROM n GROUP BY 1, 2 HAVING COUNT(*) >= 2
