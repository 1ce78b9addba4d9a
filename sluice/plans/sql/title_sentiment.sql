WITH named AS (
  SELECT id, type, CASE type WHEN 'movie' THEN title WHEN 'tvseries' THEN name END AS title FROM title_index
),
titles AS (
  SELECT *, lower(regexp_replace(' ' || title || ' ', '[^\p{L}\p{Nd}]+', ' ', 'g')) AS phrase
  FROM named WHERE title <> 'N/A' AND regexp_matches(title, '[\p{L}\p{Nd}]')
),
texts AS (
  SELECT lower(trim(sentiment)) AS sentiment, lower(regexp_replace(' ' || content || ' ', '[^\p{L}\p{Nd}]+', ' ', 'g')) AS words
  FROM (SELECT DISTINCT * FROM posts)
)
SELECT t.id, t.type, t.title, count(*) AS posts,
  count(*) FILTER (WHERE sentiment = 'positive') AS positive,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
FROM titles t JOIN texts p ON contains(p.words, t.phrase)
GROUP BY t.id, t.type, t.title
