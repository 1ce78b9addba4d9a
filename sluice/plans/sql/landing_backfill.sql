-- use: messages
-- use: responses
-- use: files
WITH copies AS (
  SELECT type, page, 2 AS source_rank, 'topic' AS source, message_ts AS captured_at, CAST(len(data) AS INTEGER) AS record_count,
         "offset" AS number, "partition", NULL AS path FROM acc
  UNION ALL
  SELECT type, page, 1, 'response', fetched_at, record_count, response_id, NULL, NULL FROM envelopes
  UNION ALL
  SELECT type, page, 0, 'file', modified_at, CAST(json_array_length(j, '$.data') AS INTEGER), NULL, NULL, path
  FROM lfc WHERE copy_date IS NOT NULL AND content_error IS NULL AND type = copy_type AND NOT regexp_matches(name, ' \(\d+\)\.json$')
),
dated AS (
  SELECT *, CAST(make_timestamp(epoch_us(captured_at)) AS DATE) AS snapshot_date,
         floor((epoch_us(captured_at) - 1725148800000000) / 21600000000.0) AS sweep
  FROM copies
)
SELECT type, snapshot_date, page, source, captured_at, record_count
FROM dated
QUALIFY row_number() OVER (PARTITION BY type, snapshot_date, page
  ORDER BY sweep DESC, source_rank DESC, captured_at DESC, number DESC, "partition" DESC, path DESC) = 1
