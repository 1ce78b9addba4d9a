-- use: responses
WITH el AS (
  SELECT response_id, page, UNNEST(range(len(arr))) AS pos, UNNEST(arr) AS rec
  FROM (SELECT *, CAST(json_extract(j, '$.results') AS JSON[]) AS arr FROM racc WHERE feed = 'movie')
), typed AS (
  SELECT response_id, page, CAST(pos AS INTEGER) AS pos,
    TRY_CAST(json_extract_string(rec, '$.adult') AS BOOLEAN) AS adult,
    json_extract_string(rec, '$.backdrop_path') AS backdrop_path,
    TRY_CAST(json_extract(rec, '$.genre_ids') AS INTEGER[]) AS genre_ids,
    TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
    json_extract_string(rec, '$.original_language') AS original_language,
    json_extract_string(rec, '$.original_title') AS original_title,
    json_extract_string(rec, '$.overview') AS overview,
    TRY_CAST(json_extract_string(rec, '$.popularity') AS DOUBLE) AS popularity,
    json_extract_string(rec, '$.poster_path') AS poster_path,
    json_extract_string(rec, '$.release_date') AS release_date,
    json_extract_string(rec, '$.title') AS title,
    TRY_CAST(json_extract_string(rec, '$.video') AS BOOLEAN) AS video,
    TRY_CAST(json_extract_string(rec, '$.vote_average') AS DOUBLE) AS vote_average,
    TRY_CAST(json_extract_string(rec, '$.vote_count') AS BIGINT) AS vote_count
  FROM el WHERE json_type(rec) = 'OBJECT'
)
SELECT response_id, page, pos, adult, backdrop_path, genre_ids, id, original_language, original_title, overview, popularity, poster_path, release_date, title, video, vote_average, vote_count FROM typed WHERE id IS NOT NULL
