-- use: messages
-- use: src_all
-- use: title_records
SELECT r.topic, r."partition", r."offset", CAST(r.pos AS INTEGER) AS pos,
  TRY_CAST(json_extract_string(r.rec, '$.id') AS BIGINT) AS id,
  TRY_CAST(json_extract_string(r.rec, '$.popularity') AS DOUBLE) AS popularity,
  TRY_CAST(json_extract_string(r.rec, '$.vote_average') AS DOUBLE) AS vote_average,
  TRY_CAST(json_extract_string(r.rec, '$.vote_count') AS BIGINT) AS vote_count
FROM title_rec r
WHERE json_type(r.rec) = 'OBJECT'
  AND json_extract(r.rec, '$.id') IS NOT NULL AND json_extract(r.rec, '$.popularity') IS NOT NULL
  AND json_extract(r.rec, '$.vote_average') IS NOT NULL AND json_extract(r.rec, '$.vote_count') IS NOT NULL
