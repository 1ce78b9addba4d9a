-- use: messages
-- use: src_latest
-- use: rankings
WITH rank_in AS (SELECT *, snapshot_date AS o1, page AS o2, pos AS o3, '' AS o4 FROM rank_kept),
-- use: fold_rankings
done AS (SELECT 1)
SELECT * FROM rank_upserted
