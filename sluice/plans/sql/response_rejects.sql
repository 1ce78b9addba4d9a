-- use: responses
SELECT response_id, feed, http_status, error AS reason FROM rdec WHERE error IS NOT NULL
