-- use: messages
-- use: src_all
-- use: title_records
-- use: fold_send
-- use: fold_titles
-- use: upsert_titles
SELECT * EXCLUDE (in_target) FROM upserted
