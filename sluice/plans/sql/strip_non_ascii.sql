SELECT post_id, regexp_replace(content, '[^\x00-\x7F]', '', 'g') AS content FROM posts
