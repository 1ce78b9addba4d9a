-- use: responses
SELECT response_id, (http_status = 200 AND has_rankings) AS passes,
  CASE WHEN http_status = 200 AND has_rankings THEN CAST(json_array_length(j, '$.rankings') AS INTEGER) END AS item_count
FROM rdec WHERE feed = 'sport_ranking'
