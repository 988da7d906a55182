SELECT ind,
       first_name || ' ' || last_name AS user_name,
       age,
       CASE WHEN regexp_full_match(date_joined, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(date_joined, '%Y-%m-%d %H:%M:%S') END AS date_joined
FROM (SELECT DISTINCT ind, first_name, last_name, age, date_joined FROM user_records) AS d
