SELECT * FROM title_index ORDER BY id LIMIT 100
