WITH k AS (
  SELECT DISTINCT "index" AS ind, 1 AS src FROM post_records WHERE "index" IS NOT NULL
  UNION ALL SELECT DISTINCT ind, 2 FROM geo_records WHERE ind IS NOT NULL
  UNION ALL SELECT DISTINCT ind, 3 FROM user_records WHERE ind IS NOT NULL)
SELECT ind, bool_or(src = 1) AS in_posts, bool_or(src = 2) AS in_geo, bool_or(src = 3) AS in_users
FROM k GROUP BY ind
HAVING NOT (bool_or(src = 1) AND bool_or(src = 2) AND bool_or(src = 3))
