-- use: messages
SELECT type, snapshot_date, page, topic, "partition", "offset", message_ts, CAST(len(data) AS INTEGER) AS record_count
FROM acc
