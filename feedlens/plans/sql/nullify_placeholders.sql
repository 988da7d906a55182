SELECT "index", unique_id,
       CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title,
       CASE WHEN description = 'No description available Story format' THEN NULL ELSE description END AS description,
       CASE WHEN poster_name = 'User Info Error' THEN NULL ELSE poster_name END AS poster_name,
       CASE WHEN follower_count = 'User Info Error' THEN NULL ELSE follower_count END AS follower_count,
       CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
       is_image_or_video,
       CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src,
       downloaded, save_location, category, topic_partition
FROM post_records
