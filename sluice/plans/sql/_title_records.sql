title_rec AS (
  SELECT type, snapshot_date, page, topic, "partition", "offset", message_ts, path,
         UNNEST(range(len(data))) AS pos, UNNEST(data) AS rec
  FROM src WHERE type IN ('movie', 'tvseries') AND topic = 'films'
),
titles_raw AS (
  SELECT type, snapshot_date, page, topic, "partition", "offset", message_ts, path, pos,
    TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(rec, '$.adult') AS BOOLEAN) AS adult,
    json_extract_string(rec, '$.backdrop_path') AS backdrop_path,
    TRY_CAST(json_extract(rec, '$.genre_ids') AS INTEGER[]) AS genre_ids,
    json_extract_string(rec, '$.original_language') AS original_language,
    json_extract_string(rec, '$.original_title') AS original_title,
    json_extract_string(rec, '$.overview') AS overview,
    TRY_CAST(json_extract_string(rec, '$.popularity') AS DOUBLE) AS popularity,
    json_extract_string(rec, '$.poster_path') AS poster_path,
    json_extract_string(rec, '$.release_date') AS release_date,
    json_extract_string(rec, '$.title') AS title,
    TRY_CAST(json_extract_string(rec, '$.video') AS BOOLEAN) AS video,
    TRY_CAST(json_extract_string(rec, '$.vote_average') AS DOUBLE) AS vote_average,
    TRY_CAST(json_extract_string(rec, '$.vote_count') AS BIGINT) AS vote_count,
    TRY_CAST(json_extract(rec, '$.origin_country') AS VARCHAR[]) AS origin_country,
    json_extract_string(rec, '$.original_name') AS original_name,
    json_extract_string(rec, '$.first_air_date') AS first_air_date,
    json_extract_string(rec, '$.name') AS name,
    json_type(rec) = 'OBJECT' AS is_obj
  FROM title_rec
),
titles AS (
  SELECT * REPLACE (
    CASE WHEN release_date = '' THEN '2024-01-01' ELSE release_date END AS release_date,
    CASE WHEN first_air_date = '' THEN '2024-01-01' ELSE first_air_date END AS first_air_date,
    CASE WHEN title = '' THEN 'N/A' ELSE title END AS title,
    CASE WHEN original_title = '' THEN 'N/A' ELSE original_title END AS original_title,
    CASE WHEN name = '' THEN 'N/A' ELSE name END AS name,
    CASE WHEN original_name = '' THEN 'N/A' ELSE original_name END AS original_name,
    CASE WHEN overview = '' THEN 'N/A' ELSE overview END AS overview,
    CASE WHEN original_language = '' THEN 'N/A' ELSE original_language END AS original_language,
    CASE WHEN backdrop_path = '' THEN 'N/A' ELSE backdrop_path END AS backdrop_path,
    CASE WHEN poster_path = '' THEN 'N/A' ELSE poster_path END AS poster_path)
  FROM titles_raw WHERE is_obj AND id IS NOT NULL
),
