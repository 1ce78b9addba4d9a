SELECT post_id, coalesce(content, '') AS content, coalesce(sentiment, '') AS sentiment FROM posts
