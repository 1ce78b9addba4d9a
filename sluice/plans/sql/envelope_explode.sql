-- use: messages
WITH el AS (
  SELECT topic, "partition", "offset", type, page, UNNEST(range(len(data))) AS pos, UNNEST(data) AS rec FROM acc
)
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, type, page,
  CASE WHEN type IN ('movie', 'tvseries') AND json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) END AS id,
  CASE WHEN type = 'sport_ranking' THEN json_extract_string(rec, '$.nameCode') END AS nameCode
FROM el
