SELECT p.ind, p.unique_id, p.title, p.description, p.follower_count, p.poster_name, p.tag_list,
       p.is_image_or_video, p.image_src, p.save_location, p.category, g.country, g.coordinates, g."timestamp"
FROM (@_clean_posts) AS p JOIN (@_clean_geo) AS g ON p.ind = g.ind
