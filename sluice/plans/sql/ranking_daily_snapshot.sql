-- use: messages
-- use: src_latest
-- use: rankings
SELECT nameCode, snapshot_date,
  arg_max(name, page * 1000000 + pos) AS name,
  arg_max(current_ranking, page * 1000000 + pos) AS current_ranking,
  arg_max(current_points, page * 1000000 + pos) AS current_points,
  arg_max(growth_point, page * 1000000 + pos) AS growth_point,
  CAST(count(*) AS INTEGER) AS appearances
FROM rank_kept GROUP BY nameCode, snapshot_date
