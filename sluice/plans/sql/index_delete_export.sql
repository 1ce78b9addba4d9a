SELECT 'tmdb-index' AS "index", CAST(id AS VARCHAR) AS id FROM (SELECT id FROM title_index ORDER BY id LIMIT 100)
