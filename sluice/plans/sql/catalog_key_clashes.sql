-- use: messages
-- use: src_latest
-- use: title_records
SELECT id, count(*) FILTER (WHERE type = 'movie') AS movie_rows, count(*) FILTER (WHERE type = 'tvseries') AS tv_rows
FROM titles GROUP BY id
HAVING count(*) FILTER (WHERE type = 'movie') > 0 AND count(*) FILTER (WHERE type = 'tvseries') > 0
