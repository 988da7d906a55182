SELECT country, posts, videos
FROM (SELECT country, posts, videos, avg(posts) OVER () AS mean_posts
      FROM (SELECT country, count(*) AS posts, count_if(is_image_or_video = 'video')::BIGINT AS videos
            FROM (@join_posts_geo) AS located WHERE country IS NOT NULL GROUP BY country) AS totals) AS compared
WHERE posts > mean_posts
