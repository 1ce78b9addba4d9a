-- use: messages
-- use: src_latest
-- use: title_records
-- use: fold_snapshot
-- use: fold_titles
-- use: upsert_titles
SELECT id,
  CASE WHEN in_target THEN type END AS type, CASE WHEN in_target THEN adult END AS adult,
  CASE WHEN in_target THEN backdrop_path END AS backdrop_path, CASE WHEN in_target THEN genre_ids END AS genre_ids,
  CASE WHEN in_target THEN original_language END AS original_language,
  CASE WHEN in_target THEN original_title END AS original_title, CASE WHEN in_target THEN overview END AS overview,
  popularity, CASE WHEN in_target THEN poster_path END AS poster_path,
  CASE WHEN in_target THEN release_date END AS release_date, CASE WHEN in_target THEN title END AS title,
  CASE WHEN in_target THEN video END AS video, vote_average, vote_count,
  CASE WHEN in_target THEN origin_country END AS origin_country,
  CASE WHEN in_target THEN original_name END AS original_name,
  CASE WHEN in_target THEN first_air_date END AS first_air_date, CASE WHEN in_target THEN name END AS name
FROM upserted
