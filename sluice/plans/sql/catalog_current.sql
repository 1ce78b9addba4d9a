-- use: messages
-- use: src_latest
-- use: title_records
-- use: fold_snapshot
-- use: fold_titles
-- use: upsert_titles
SELECT * EXCLUDE (in_target) FROM upserted
