-- use: messages
WITH el AS (
  SELECT topic, "partition", "offset", UNNEST(range(len(data))) AS pos, UNNEST(data) AS rec
  FROM acc WHERE type = 'sport_ranking' AND topic = 'sports'
)
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, json_extract_string(rec, '$.nameCode') AS nameCode,
  TRY_CAST(json_extract_string(rec, '$.current_points') AS DOUBLE) - TRY_CAST(json_extract_string(rec, '$.previous_points') AS DOUBLE) AS growth_point
FROM el WHERE json_extract_string(rec, '$.nameCode') IS NOT NULL
