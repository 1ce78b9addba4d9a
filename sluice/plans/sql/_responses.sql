resp AS (
  SELECT *, CAST((fetched_at AT TIME ZONE 'UTC') AS DATE) AS snapshot_date,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM feed_responses
),
rchk AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', FALSE) AS is_obj,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY', FALSE) AS has_results,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.rankings') = 'ARRAY', FALSE) AS has_rankings,
    CASE WHEN json_type(j, '$.page') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.page') AS INTEGER) END AS body_page
  FROM resp
),
rdec AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http_status'
         WHEN j IS NULL THEN 'not_json'
         WHEN NOT ((feed IN ('movie', 'tvseries') AND has_results) OR (feed = 'sport_ranking' AND has_rankings)) THEN 'bad_shape'
         WHEN feed IN ('movie', 'tvseries') AND body_page IS NULL THEN 'no_page' END AS error,
    CASE WHEN feed = 'sport_ranking' THEN requested_page ELSE body_page END AS page
  FROM rchk
),
racc AS (SELECT * FROM rdec WHERE error IS NULL),
items AS (
  SELECT response_id, page, snapshot_date, fetched_at, UNNEST(range(len(arr))) AS pos, UNNEST(arr) AS item
  FROM (SELECT *, CAST(json_extract(j, '$.rankings') AS JSON[]) AS arr FROM racc WHERE feed = 'sport_ranking')
),
flat_items AS (
  SELECT response_id, page, snapshot_date, fetched_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(item, '$.team.name') AS name,
    json_extract_string(item, '$.team.nameCode') AS nameCode,
    TRY_CAST(json_extract_string(item, '$.ranking') AS INTEGER) AS current_ranking,
    TRY_CAST(json_extract_string(item, '$.points') AS DOUBLE) AS current_points,
    TRY_CAST(json_extract_string(item, '$.previousRanking') AS INTEGER) AS previous_ranking,
    TRY_CAST(json_extract_string(item, '$.previousPoints') AS DOUBLE) AS previous_points
  FROM items
),
kept_items AS (
  SELECT *, current_points - previous_points AS growth_point FROM flat_items
  WHERE name IS NOT NULL AND nameCode IS NOT NULL AND current_ranking IS NOT NULL
),
envelopes AS (
  SELECT r.response_id, r.feed AS type, CASE WHEN r.feed = 'sport_ranking' THEN 'sports' ELSE 'films' END AS topic,
    r.snapshot_date, r.page, r.fetched_at,
    CAST(CASE WHEN r.feed = 'sport_ranking' THEN (SELECT count(*) FROM kept_items k WHERE k.response_id = r.response_id)
              ELSE json_array_length(r.j, '$.results') END AS INTEGER) AS record_count
  FROM racc r
),
