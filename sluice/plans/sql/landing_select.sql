-- use: files
SELECT path,
  CAST(try_strptime(regexp_extract(name, '^movie_(\d{4}-\d{2}-\d{2})_(\d+)\.json$', 1), '%Y-%m-%d') AS DATE) AS snapshot_date,
  CASE WHEN regexp_full_match(name, '^movie_(\d{4}-\d{2}-\d{2})_(\d+)\.json$')
       THEN TRY_CAST(regexp_extract(name, '^movie_(\d{4}-\d{2}-\d{2})_(\d+)\.json$', 2) AS INTEGER) END AS page
FROM lfc WHERE starts_with(name, 'movie') AND ends_with(name, '.json')
