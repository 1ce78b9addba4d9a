-- use: messages
-- use: src_all
-- use: title_records
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos,
  CASE WHEN release_date = '' THEN '2024-01-01' ELSE release_date END AS release_date,
  CASE WHEN first_air_date = '' THEN '2024-01-01' ELSE first_air_date END AS first_air_date
FROM titles_raw
