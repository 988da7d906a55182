SELECT "timestamp" AS raw_value, parsed FROM (@_parsed_geo_time) AS g
