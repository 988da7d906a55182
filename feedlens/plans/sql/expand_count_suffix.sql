SELECT follower_count, replace(replace(follower_count, 'k', '000'), 'M', '000000') AS expanded FROM post_records
