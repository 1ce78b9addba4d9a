-- use: messages
-- use: src_all
-- use: title_records
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos,
  CASE WHEN title = '' THEN 'N/A' ELSE title END AS title,
  CASE WHEN original_title = '' THEN 'N/A' ELSE original_title END AS original_title,
  CASE WHEN name = '' THEN 'N/A' ELSE name END AS name,
  CASE WHEN original_name = '' THEN 'N/A' ELSE original_name END AS original_name,
  CASE WHEN overview = '' THEN 'N/A' ELSE overview END AS overview,
  CASE WHEN original_language = '' THEN 'N/A' ELSE original_language END AS original_language,
  CASE WHEN backdrop_path = '' THEN 'N/A' ELSE backdrop_path END AS backdrop_path,
  CASE WHEN poster_path = '' THEN 'N/A' ELSE poster_path END AS poster_path
FROM titles_raw
