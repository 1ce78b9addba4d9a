SELECT post_id, lower(content) AS content FROM posts
