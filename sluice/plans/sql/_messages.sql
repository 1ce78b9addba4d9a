msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
),
dec AS (
  SELECT topic, "partition", "offset", "timestamp" AS message_ts,
         CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS snapshot_date,
         value, try(decode(value)) AS txt
  FROM msgs
),
chk AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS j FROM dec
),
hdr AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN txt IS NULL THEN 'not_utf8'
         WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT'
           OR coalesce(json_type(j, '$.data'), '') <> 'ARRAY'
           OR coalesce(json_type(j, '$.page'), '') NOT IN ('BIGINT', 'UBIGINT')
           OR TRY_CAST(json_extract_string(j, '$.page') AS INTEGER) IS NULL
           OR coalesce(json_extract_string(j, '$.type'), '') NOT IN ('movie', 'tvseries', 'sport_ranking')
         THEN 'bad_envelope' END AS error
  FROM chk
),
acc AS (
  SELECT topic, "partition", "offset", message_ts, snapshot_date,
         json_extract_string(j, '$.type') AS type,
         CAST(json_extract_string(j, '$.page') AS INTEGER) AS page,
         CAST(json_extract(j, '$.data') AS JSON[]) AS data
  FROM hdr WHERE error IS NULL
),
latest AS (
  SELECT * FROM acc
  QUALIFY row_number() OVER (PARTITION BY type, snapshot_date, page
                             ORDER BY message_ts DESC, "offset" DESC, "partition" DESC) = 1
),
