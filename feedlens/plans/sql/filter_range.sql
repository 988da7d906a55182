SELECT ind, "timestamp", latitude, longitude, country, topic_partition
FROM (@_parsed_geo_time) AS g
WHERE year(parsed) BETWEEN 2018 AND 2022
