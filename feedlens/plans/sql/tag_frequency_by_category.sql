WITH t AS (
  SELECT category,
         list_distinct(list_filter(list_transform(string_split(tag_list, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                   lambda x: x <> '')) AS tags
  FROM (@_clean_posts) AS p
  WHERE tag_list IS NOT NULL)
SELECT category, tag, COUNT(*) AS post_count
FROM (SELECT category, unnest(tags) AS tag FROM t) AS e
GROUP BY 1, 2
