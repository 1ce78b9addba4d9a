-- use: responses
WITH lat AS (
  SELECT * FROM racc
  QUALIFY row_number() OVER (PARTITION BY feed, snapshot_date, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
src AS (
  SELECT feed AS type, snapshot_date, page, 'films' AS topic, 0 AS "partition", 0 AS "offset", fetched_at AS message_ts,
         CAST(NULL AS VARCHAR) AS path, CAST(json_extract(j, '$.results') AS JSON[]) AS data
  FROM lat WHERE feed IN ('movie', 'tvseries')
),
-- use: title_records
-- use: fold_snapshot
-- use: fold_titles
-- use: upsert_titles
done AS (SELECT 1)
SELECT * EXCLUDE (in_target) FROM upserted
