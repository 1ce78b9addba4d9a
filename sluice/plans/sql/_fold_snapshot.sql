fold_in AS (
  SELECT *, CASE WHEN type = 'movie' THEN 0 ELSE 1 END AS o1, snapshot_date AS o2, page AS o3, pos AS o4, '' AS o5
  FROM titles
),
