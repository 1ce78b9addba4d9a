-- use: messages
-- use: src_latest
-- use: rankings
daily AS (
  SELECT nameCode, snapshot_date,
    arg_max(current_ranking, page * 1000000 + pos) AS current_ranking,
    arg_max(current_points, page * 1000000 + pos) AS current_points
  FROM rank_kept GROUP BY nameCode, snapshot_date
),
lagged AS (
  SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(current_ranking) OVER w AS previous_ranking,
         lag(current_points) OVER w AS previous_points
  FROM daily WINDOW w AS (PARTITION BY nameCode ORDER BY snapshot_date)
)
SELECT nameCode, snapshot_date, current_ranking, previous_date, previous_ranking,
  previous_ranking - current_ranking AS rank_change, current_points - previous_points AS points_change
FROM lagged WHERE previous_date IS NOT NULL
