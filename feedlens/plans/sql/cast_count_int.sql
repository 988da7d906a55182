SELECT follower_count,
       CASE WHEN regexp_full_match(replace(replace(follower_count, 'k', '000'), 'M', '000000'), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(replace(replace(follower_count, 'k', '000'), 'M', '000000')) AS INTEGER) END AS follower_count_int
FROM post_records
