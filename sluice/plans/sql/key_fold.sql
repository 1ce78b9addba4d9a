-- use: messages
-- use: src_latest
-- use: title_records
-- use: fold_snapshot
-- use: fold_titles
SELECT * FROM folded
