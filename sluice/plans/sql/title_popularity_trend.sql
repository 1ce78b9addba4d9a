-- use: messages
-- use: src_latest
-- use: title_records
daily AS (
  SELECT type, id, snapshot_date, arg_max(popularity, page * 1000000 + pos) AS popularity
  FROM titles_raw WHERE is_obj AND id IS NOT NULL GROUP BY type, id, snapshot_date
)
SELECT type, id, snapshot_date, popularity,
  lag(snapshot_date) OVER w AS previous_date,
  lag(popularity) OVER w AS previous_popularity,
  popularity - lag(popularity) OVER w AS change
FROM daily WINDOW w AS (PARTITION BY type, id ORDER BY snapshot_date)
