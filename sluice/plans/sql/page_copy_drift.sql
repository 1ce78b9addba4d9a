-- use: messages
keyed AS (
  SELECT type, snapshot_date, page, message_ts, "offset", "partition",
    list_distinct(list_filter(list_transform(data, lambda r:
      CASE WHEN type IN ('movie', 'tvseries') THEN CAST(TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS VARCHAR)
           ELSE json_extract_string(r, '$.nameCode') END), lambda k: k IS NOT NULL)) AS keys
  FROM acc
),
per_page AS (
  SELECT type, snapshot_date, page, count(*) AS copies,
    arg_min(keys, (epoch_us(message_ts), "offset", "partition")) AS first_keys,
    arg_max(keys, (epoch_us(message_ts), "offset", "partition")) AS last_keys
  FROM keyed GROUP BY type, snapshot_date, page
)
SELECT type, snapshot_date, page, copies,
  CAST(len(list_filter(last_keys, lambda k: NOT list_contains(first_keys, k))) AS INTEGER) AS keys_added,
  CAST(len(list_filter(first_keys, lambda k: NOT list_contains(last_keys, k))) AS INTEGER) AS keys_dropped
FROM per_page
