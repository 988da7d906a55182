SELECT CAST(10 * floor(coordinates[1] / 10) AS INTEGER) AS cell_lat,
       CAST(10 * floor(coordinates[2] / 10) AS INTEGER) AS cell_lon,
       COUNT(*) AS geo_count, COUNT(DISTINCT country) AS country_count
FROM (@_clean_geo) AS g
WHERE coordinates[1] BETWEEN -90 AND 90 AND coordinates[2] BETWEEN -180 AND 180
GROUP BY 1, 2
