-- use: messages
-- use: src_latest
-- use: title_records
WITH kept AS (SELECT * FROM titles_raw WHERE is_obj AND id IS NOT NULL)
SELECT type, id, snapshot_date,
  arg_max(popularity, page * 1000000 + pos) AS popularity,
  arg_max(vote_average, page * 1000000 + pos) AS vote_average,
  arg_max(vote_count, page * 1000000 + pos) AS vote_count,
  CAST(count(*) AS INTEGER) AS appearances
FROM kept GROUP BY type, id, snapshot_date
