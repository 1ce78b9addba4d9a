-- use: responses
SELECT response_id, topic, type AS key, type, page, record_count FROM envelopes
