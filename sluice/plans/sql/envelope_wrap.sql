-- use: responses
WITH el AS (
  SELECT response_id, feed, page, UNNEST(range(len(arr))) AS pos, UNNEST(arr) AS rec
  FROM (SELECT *, CAST(json_extract(j, '$.results') AS JSON[]) AS arr FROM racc WHERE feed IN ('movie', 'tvseries'))
), kept AS (
  SELECT response_id, feed, page, pos, TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id
  FROM el WHERE json_type(rec) = 'OBJECT'
)
SELECT response_id, feed AS type, page, list(id ORDER BY pos) AS record_ids, CAST(count(*) AS INTEGER) AS record_count
FROM kept WHERE id IS NOT NULL GROUP BY response_id, feed, page
