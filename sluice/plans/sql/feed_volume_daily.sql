-- use: messages
WITH el AS (
  SELECT type, snapshot_date, UNNEST(data) AS rec FROM latest
), keys AS (
  SELECT type, snapshot_date, count(DISTINCT CASE WHEN type = 'sport_ranking' THEN json_extract_string(rec, '$.nameCode')
                                                  ELSE CAST(TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS VARCHAR) END) AS k
  FROM el GROUP BY type, snapshot_date
)
SELECT l.type, l.snapshot_date, count(*) AS pages, CAST(sum(len(l.data)) AS BIGINT) AS records,
       CAST(coalesce(max(k.k), 0) AS BIGINT) AS distinct_keys
FROM latest l LEFT JOIN keys k ON l.type = k.type AND l.snapshot_date = k.snapshot_date
GROUP BY l.type, l.snapshot_date
