WITH t AS (SELECT post_id, lower(coalesce(content, '')) AS s FROM posts)
SELECT post_id,
  CASE WHEN s = '' THEN ['']
       WHEN rtrim(s, E' \t\n\x0B\f\r') = '' THEN CAST([] AS VARCHAR[])
       ELSE regexp_split_to_array(rtrim(s, E' \t\n\x0B\f\r'), '[ \t\n\x0B\f\r]') END AS words
FROM t
