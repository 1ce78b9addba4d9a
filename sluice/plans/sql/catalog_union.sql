-- use: messages
-- use: src_all
-- use: title_records
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, type, id, title, name FROM titles_raw
