-- use: files
SELECT type, copy_date AS snapshot_date, page, path, modified_at, CAST(json_array_length(j, '$.data') AS INTEGER) AS record_count
FROM lfc
WHERE copy_date IS NOT NULL AND content_error IS NULL AND type = copy_type
QUALIFY row_number() OVER (PARTITION BY type, copy_date, page ORDER BY modified_at DESC, path DESC) = 1
