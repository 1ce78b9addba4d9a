lf AS (
  SELECT path, content, modified_at, regexp_extract(path, '[^/]*$', 0) AS name,
         CASE WHEN json_valid(content) THEN content::JSON END AS j
  FROM landed_files
),
lfc AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT'
           OR coalesce(json_type(j, '$.data'), '') <> 'ARRAY'
           OR coalesce(json_type(j, '$.page'), '') NOT IN ('BIGINT', 'UBIGINT')
           OR TRY_CAST(json_extract_string(j, '$.page') AS INTEGER) IS NULL
           OR coalesce(json_extract_string(j, '$.type'), '') NOT IN ('movie', 'tvseries', 'sport_ranking')
         THEN 'bad_envelope' END AS content_error,
    json_extract_string(j, '$.type') AS type,
    TRY_CAST(json_extract_string(j, '$.page') AS INTEGER) AS page,
    CAST(try_strptime(regexp_extract(name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS any_date,
    regexp_extract(name, '^(movie|tvseries|sport_ranking)_(\d{4}-\d{2}-\d{2})_(\d+)( \(\d+\))?\.json$', 1) AS copy_type,
    CAST(try_strptime(regexp_extract(name, '^(movie|tvseries|sport_ranking)_(\d{4}-\d{2}-\d{2})_(\d+)( \(\d+\))?\.json$', 2), '%Y-%m-%d') AS DATE) AS copy_date
  FROM lf
),
