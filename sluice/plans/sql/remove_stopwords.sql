-- use: stopwords
SELECT post_id, content FROM no_stop
