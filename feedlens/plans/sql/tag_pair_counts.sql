WITH t AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(list_transform(string_split(tag_list, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                   lambda x: x <> '')) AS tags
  FROM (@_clean_posts) AS p
  WHERE tag_list IS NOT NULL),
e AS (SELECT rid, unnest(tags) AS tag FROM t)
SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS pair_count
FROM e a JOIN e b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
