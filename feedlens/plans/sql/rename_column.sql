SELECT "index" AS ind, unique_id, title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, category, topic_partition
FROM post_records
