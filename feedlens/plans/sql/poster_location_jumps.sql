WITH places AS (
  SELECT DISTINCT p.poster_name, g."timestamp" AS t, g.coordinates[1] AS lat, g.coordinates[2] AS lon
  FROM (@_clean_posts) AS p JOIN (@_clean_geo) AS g ON p.ind = g.ind
  WHERE p.poster_name IS NOT NULL AND g."timestamp" IS NOT NULL
    AND g.coordinates[1] BETWEEN -90 AND 90 AND g.coordinates[2] BETWEEN -180 AND 180),
pairs AS (
  SELECT poster_name, lag(t) OVER w AS from_time, lag(lat) OVER w AS from_latitude, lag(lon) OVER w AS from_longitude,
         t AS to_time, lat AS to_latitude, lon AS to_longitude
  FROM places WINDOW w AS (PARTITION BY poster_name ORDER BY t, lat, lon)),
measured AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(to_latitude - from_latitude) / 2), 2)
    + cos(radians(from_latitude)) * cos(radians(to_latitude)) * pow(sin(radians(to_longitude - from_longitude) / 2), 2)))) AS distance_km
  FROM pairs WHERE from_time IS NOT NULL)
SELECT * FROM measured
WHERE distance_km > 100 AND distance_km > 1000 * (epoch_us(to_time) - epoch_us(from_time)) / 3600000000.0
