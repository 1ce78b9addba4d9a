-- use: messages
SELECT topic, "partition", "offset", snapshot_date,
       type || '_' || strftime(snapshot_date, '%Y-%m-%d') || '_' || CAST(page AS VARCHAR) || '.json' AS file_name
FROM acc
