SELECT "index" AS ind,
       unique_id,
       CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title,
       CASE WHEN description = 'No description available Story format' THEN NULL ELSE description END AS description,
       CASE WHEN follower_count = 'User Info Error' THEN NULL
            WHEN regexp_full_match(replace(replace(follower_count, 'k', '000'), 'M', '000000'), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(replace(replace(follower_count, 'k', '000'), 'M', '000000')) AS INTEGER) END AS follower_count,
       CASE WHEN poster_name = 'User Info Error' THEN NULL ELSE poster_name END AS poster_name,
       CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
       is_image_or_video,
       CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src,
       replace(save_location, 'Local save in ', '') AS save_location,
       category
FROM (SELECT DISTINCT "index", unique_id, title, description, poster_name, follower_count, tag_list,
                      is_image_or_video, image_src, downloaded, save_location, category
      FROM post_records) AS d
