rank_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY nameCode ORDER BY o1, o2, o3, o4) AS rn_first,
    row_number() OVER (PARTITION BY nameCode ORDER BY o1 DESC, o2 DESC, o3 DESC, o4 DESC) AS rn_last
  FROM rank_in
),
rank_folded AS (
  SELECT f.nameCode, f.name, l.current_ranking, l.current_points, l.previous_ranking, l.previous_points,
         l.growth_point, 'sport_ranking' AS type
  FROM (SELECT * FROM rank_ranked WHERE rn_first = 1) f
  JOIN (SELECT * FROM rank_ranked WHERE rn_last = 1) l USING (nameCode)
),
rank_upserted AS (
  SELECT coalesce(t.nameCode, f.nameCode) AS nameCode,
    CASE WHEN t.nameCode IS NOT NULL THEN t.name ELSE f.name END AS name,
    CASE WHEN f.nameCode IS NOT NULL THEN f.current_ranking ELSE t.current_ranking END AS current_ranking,
    CASE WHEN f.nameCode IS NOT NULL THEN f.current_points ELSE t.current_points END AS current_points,
    CASE WHEN f.nameCode IS NOT NULL THEN f.previous_ranking ELSE t.previous_ranking END AS previous_ranking,
    CASE WHEN f.nameCode IS NOT NULL THEN f.previous_points ELSE t.previous_points END AS previous_points,
    CASE WHEN f.nameCode IS NOT NULL THEN f.growth_point ELSE t.growth_point END AS growth_point,
    CASE WHEN t.nameCode IS NOT NULL THEN t.type ELSE f.type END AS type
  FROM ranking_index t FULL OUTER JOIN rank_folded f ON t.nameCode = f.nameCode
),
