sw AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words WHERE word IS NOT NULL AND word <> ''),
no_stop AS (
  SELECT p.post_id, p.sentiment,
    array_to_string(list_filter(string_split(p.content, ' '), lambda t: NOT list_contains(sw.words, lower(t))), ' ') AS content
  FROM posts p, sw
),
