-- use: messages
SELECT topic, "partition", "offset",
  CASE WHEN error IS NULL THEN json_extract_string(j, '$.type') END AS type,
  CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(j, '$.page') AS INTEGER) END AS page,
  CASE WHEN error IS NULL THEN CAST(json_array_length(j, '$.data') AS INTEGER) END AS record_count,
  error
FROM hdr
