SELECT follower_count AS raw_value, COUNT(*) AS rows
FROM post_records
WHERE follower_count IS NOT NULL AND follower_count <> 'User Info Error'
  AND NOT (regexp_full_match(replace(replace(follower_count, 'k', '000'), 'M', '000000'), '\s*[+-]?[0-9]+\s*')
           AND TRY_CAST(trim(replace(replace(follower_count, 'k', '000'), 'M', '000000')) AS INTEGER) IS NOT NULL)
GROUP BY 1
