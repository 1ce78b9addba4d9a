rank_rec AS (
  SELECT type, snapshot_date, page, topic, "partition", "offset", path, UNNEST(range(len(data))) AS pos, UNNEST(data) AS rec
  FROM src WHERE type = 'sport_ranking' AND topic = 'sports'
),
rank_rows AS (
  SELECT snapshot_date, page, pos, path,
    CASE WHEN json_extract_string(rec, '$.name') = '' THEN 'N/A' ELSE json_extract_string(rec, '$.name') END AS name,
    json_extract_string(rec, '$.nameCode') AS nameCode,
    TRY_CAST(json_extract_string(rec, '$.current_ranking') AS INTEGER) AS current_ranking,
    TRY_CAST(json_extract_string(rec, '$.current_points') AS DOUBLE) AS current_points,
    TRY_CAST(json_extract_string(rec, '$.previous_ranking') AS INTEGER) AS previous_ranking,
    TRY_CAST(json_extract_string(rec, '$.previous_points') AS DOUBLE) AS previous_points,
    TRY_CAST(json_extract_string(rec, '$.growth_point') AS DOUBLE) AS growth_point
  FROM rank_rec
  WHERE json_type(rec) = 'OBJECT'
),
rank_kept AS (
  SELECT * FROM rank_rows
  WHERE nameCode IS NOT NULL AND nameCode <> '' AND name IS NOT NULL AND current_ranking IS NOT NULL
),
