SELECT response_id, feed,
  CASE WHEN feed IN ('movie', 'tvseries') THEN 'films' WHEN feed = 'sport_ranking' THEN 'sports' END AS topic
FROM feed_responses
