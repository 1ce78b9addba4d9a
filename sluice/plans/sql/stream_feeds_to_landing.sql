-- use: responses
SELECT type, snapshot_date, page, response_id, record_count
FROM envelopes
QUALIFY row_number() OVER (PARTITION BY type, snapshot_date, page ORDER BY fetched_at DESC, response_id DESC) = 1
