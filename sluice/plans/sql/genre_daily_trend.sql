-- use: messages
-- use: src_latest
-- use: title_records
WITH daily AS (
  SELECT * FROM titles
  QUALIFY row_number() OVER (PARTITION BY type, id, snapshot_date ORDER BY page DESC, pos DESC) = 1
),
listed AS (
  SELECT DISTINCT type, id, snapshot_date, popularity, vote_average, vote_count, genre_id
  FROM (SELECT *, UNNEST(genre_ids) AS genre_id FROM daily) WHERE genre_id IS NOT NULL
)
SELECT type, genre_id, snapshot_date, count(*) AS titles, avg(popularity) AS popularity,
  sum(vote_average * vote_count) / nullif(sum(vote_count) FILTER (WHERE vote_average IS NOT NULL), 0) AS vote_average,
  first(id ORDER BY popularity DESC, id) FILTER (WHERE popularity IS NOT NULL) AS top_id
FROM listed GROUP BY type, genre_id, snapshot_date
