SELECT ind, country, coordinates,
       CASE WHEN coordinates[1] IS NULL OR coordinates[2] IS NULL THEN 'missing' ELSE 'out_of_range' END AS problem
FROM (@_clean_geo) AS g
WHERE coordinates[1] IS NULL OR coordinates[2] IS NULL
   OR NOT (coordinates[1] BETWEEN -90 AND 90) OR NOT (coordinates[2] BETWEEN -180 AND 180)
