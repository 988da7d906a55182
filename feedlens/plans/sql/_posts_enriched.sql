SELECT p.ind, p.unique_id, p.title, p.category, p.poster_name, p.follower_count, p.is_image_or_video,
       g.country, g.coordinates, g."timestamp" AS post_time, u.user_name, u.age,
       CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
            WHEN u.age BETWEEN 36 AND 50 THEN '36-50' WHEN u.age > 50 THEN '50+' END AS age_group,
       u.date_joined
FROM (@_clean_posts) AS p
JOIN (@_clean_geo) AS g ON p.ind = g.ind
JOIN (@_clean_users) AS u ON p.ind = u.ind
