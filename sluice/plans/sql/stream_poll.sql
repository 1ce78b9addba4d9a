SELECT response_id, feed,
  CAST(floor((epoch_us(fetched_at) - epoch_us(TIMESTAMPTZ '2024-09-01 00:00:00+00')) / 21600000000) AS INTEGER) AS sweep,
  requested_page
FROM feed_responses
