-- use: files
WITH sel AS (
  SELECT * FROM lfc
  WHERE (starts_with(name, 'movie') OR starts_with(name, 'tvseries')) AND ends_with(name, '.json')
    AND any_date IS NOT NULL AND content_error IS NULL AND type IN ('movie', 'tvseries')
),
src AS (
  SELECT type, any_date AS snapshot_date, page, 'films' AS topic, 0 AS "partition", 0 AS "offset",
         CAST(NULL AS TIMESTAMPTZ) AS message_ts, path, CAST(json_extract(j, '$.data') AS JSON[]) AS data
  FROM sel
),
-- use: title_records
fold_in AS (
  SELECT *, CASE WHEN type = 'movie' THEN 0 ELSE 1 END AS o1, snapshot_date AS o2, page AS o3, pos AS o4, path AS o5
  FROM titles
),
-- use: fold_titles
-- use: upsert_titles
done AS (SELECT 1)
SELECT * EXCLUDE (in_target) FROM upserted
