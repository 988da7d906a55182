WITH RECURSIVE carried AS (
  SELECT DISTINCT poster_name,
         regexp_replace(regexp_replace(lower(title), '\s+', ' ', 'g'), '^ | $', '', 'g') AS t,
         regexp_replace(regexp_replace(lower(description), '\s+', ' ', 'g'), '^ | $', '', 'g') AS d
  FROM (@_clean_posts) AS p
  WHERE poster_name IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL),
shared AS (
  SELECT a.poster_name AS a, b.poster_name AS b, a.t, a.d
  FROM carried a JOIN carried b ON a.t = b.t AND a.d = b.d AND a.poster_name <> b.poster_name
  WHERE a.t <> '' OR a.d <> ''),
links AS (SELECT DISTINCT a, b FROM shared),
reached AS (
  SELECT a AS poster_name, a AS other FROM links
  UNION
  SELECT r.poster_name, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT r.poster_name, MIN(r.other) AS network, COUNT(*) AS poster_count, ANY_VALUE(s.n) AS shared_texts
FROM reached r
JOIN (SELECT a, COUNT(DISTINCT (t, d)) AS n FROM shared GROUP BY a) AS s ON s.a = r.poster_name
GROUP BY r.poster_name
