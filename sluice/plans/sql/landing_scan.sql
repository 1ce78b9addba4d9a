-- use: files
SELECT path, type, page, any_date AS snapshot_date, CAST(json_array_length(j, '$.data') AS INTEGER) AS record_count
FROM lfc WHERE content_error IS NULL
