SELECT post_id, translate(content, '!"#$%&''()*+,-./:;<=>?@[\]^_{|}~', '') AS content FROM posts
