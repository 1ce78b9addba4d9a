-- use: responses
SELECT response_id, feed, body_page AS page, coalesce(body_page = 5, FALSE) AS is_last,
  CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN CAST(json_array_length(j, '$.results') AS INTEGER) END AS record_count
FROM rdec WHERE feed IN ('movie', 'tvseries') AND http_status = 200 AND is_obj
