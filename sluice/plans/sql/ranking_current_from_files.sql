-- use: files
WITH sel AS (
  SELECT * FROM lfc
  WHERE starts_with(name, 'sport_ranking') AND ends_with(name, '.json')
    AND any_date IS NOT NULL AND content_error IS NULL AND type = 'sport_ranking'
),
src AS (
  SELECT type, any_date AS snapshot_date, page, 'sports' AS topic, 0 AS "partition", 0 AS "offset", path,
         CAST(json_extract(j, '$.data') AS JSON[]) AS data
  FROM sel
),
-- use: rankings
rank_in AS (SELECT *, snapshot_date AS o1, page AS o2, pos AS o3, path AS o4 FROM rank_kept),
-- use: fold_rankings
done AS (SELECT 1)
SELECT * FROM rank_upserted
