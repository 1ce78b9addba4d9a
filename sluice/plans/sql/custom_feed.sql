-- use: responses
SELECT response_id, feed, requested_page, http_status,
  CASE WHEN error IS NULL THEN page END AS page, error AS reason,
  CASE WHEN error IS NULL THEN CAST(coalesce(json_array_length(j, '$.results'), json_array_length(j, '$.rankings')) AS INTEGER) END AS record_count
FROM rdec
