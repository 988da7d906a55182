SELECT date_joined,
       CAST(year(CASE WHEN regexp_full_match(date_joined, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(date_joined, '%Y-%m-%d %H:%M:%S') END) AS INTEGER) AS join_year
FROM user_records
