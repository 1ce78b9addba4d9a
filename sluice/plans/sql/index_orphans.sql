-- use: messages
-- use: src_latest
-- use: title_records
-- use: rankings
newest AS (SELECT max(snapshot_date) AS d FROM latest),
title_seen AS (SELECT CAST(id AS VARCHAR) AS key, max(snapshot_date) AS last_seen FROM titles GROUP BY 1),
team_seen AS (SELECT nameCode AS key, max(snapshot_date) AS last_seen FROM rank_kept GROUP BY 1),
seen AS (
  SELECT 'tmdb-index' AS "index", CAST(t.id AS VARCHAR) AS key, s.last_seen
  FROM title_index t LEFT JOIN title_seen s ON CAST(t.id AS VARCHAR) = s.key
  UNION ALL
  SELECT 'sport-ranking', r.nameCode, s.last_seen
  FROM ranking_index r LEFT JOIN team_seen s ON r.nameCode = s.key
)
SELECT "index", key, last_seen FROM seen, newest
WHERE last_seen IS NULL OR last_seen < newest.d - INTERVAL 7 DAY
