SELECT "index", unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
       image_src, save_location, category
FROM post_records
