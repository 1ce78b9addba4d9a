SELECT post_id, replace(content, '""', '') AS content FROM posts
