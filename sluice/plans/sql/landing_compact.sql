-- use: messages
WITH ranked AS (
  SELECT type, snapshot_date, octet_length(value) AS bytes,
    row_number() OVER (PARTITION BY type, snapshot_date, page ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS place
  FROM acc JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages) USING (topic, "partition", "offset")
)
SELECT type, snapshot_date, count(*) AS copies, count(*) FILTER (place = 1) AS kept, count(*) FILTER (place > 1) AS removed,
  coalesce(sum(bytes) FILTER (place > 1), 0)::BIGINT AS removed_bytes
FROM ranked GROUP BY ALL
