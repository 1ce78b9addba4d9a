-- use: messages
-- use: src_latest
-- use: title_records
WITH daily AS (
  SELECT type, id, snapshot_date, page, CAST(pos AS INTEGER) AS pos FROM titles
  QUALIFY row_number() OVER (PARTITION BY type, id, snapshot_date ORDER BY page, pos) = 1
)
SELECT type, id, snapshot_date, page, pos,
  lag(snapshot_date) OVER w AS previous_date, lag(page) OVER w AS previous_page, lag(pos) OVER w AS previous_pos
FROM daily WINDOW w AS (PARTITION BY type, id ORDER BY snapshot_date)
