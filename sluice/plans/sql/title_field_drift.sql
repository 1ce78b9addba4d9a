-- use: messages
-- use: src_latest
-- use: title_records
WITH long AS (
  SELECT type, id, 'title' AS field, title AS value FROM titles WHERE type = 'movie'
  UNION ALL SELECT type, id, 'original_title', original_title FROM titles WHERE type = 'movie'
  UNION ALL SELECT type, id, 'release_date', release_date FROM titles WHERE type = 'movie'
  UNION ALL SELECT type, id, 'name', name FROM titles WHERE type = 'tvseries'
  UNION ALL SELECT type, id, 'original_name', original_name FROM titles WHERE type = 'tvseries'
  UNION ALL SELECT type, id, 'first_air_date', first_air_date FROM titles WHERE type = 'tvseries'
  UNION ALL SELECT type, id, 'overview', overview FROM titles
  UNION ALL SELECT type, id, 'original_language', original_language FROM titles
)
SELECT type, id, field,
  CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS value_count
FROM long GROUP BY type, id, field
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
