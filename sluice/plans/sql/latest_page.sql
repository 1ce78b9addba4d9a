-- use: messages
SELECT type, snapshot_date, page, topic, "partition", "offset" FROM latest
