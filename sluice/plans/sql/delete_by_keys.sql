SELECT * FROM title_index WHERE id NOT IN (SELECT id FROM title_index ORDER BY id LIMIT 100)
