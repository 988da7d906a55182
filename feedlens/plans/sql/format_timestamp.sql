SELECT "timestamp" AS raw_value, strftime(parsed, '%Y-%m-%d %H:%M:%S') AS formatted FROM (@_parsed_geo_time) AS g
