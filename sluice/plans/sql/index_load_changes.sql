-- use: messages
-- use: src_latest
-- use: title_records
-- use: fold_snapshot
-- use: fold_titles
SELECT coalesce(t.id, f.id) AS id,
  CASE WHEN t.id IS NULL THEN 'insert' WHEN f.id IS NOT NULL THEN 'refresh' ELSE 'keep' END AS action,
  t.popularity AS old_popularity,
  CASE WHEN f.id IS NOT NULL THEN f.popularity ELSE t.popularity END AS new_popularity,
  t.vote_count AS old_vote_count,
  CASE WHEN f.id IS NOT NULL THEN f.vote_count ELSE t.vote_count END AS new_vote_count
FROM title_index t FULL OUTER JOIN folded f ON t.id = f.id
