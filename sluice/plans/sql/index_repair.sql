-- use: messages
-- use: src_latest
-- use: title_records
-- use: fold_snapshot
-- use: fold_titles
WITH thin AS (
  SELECT id, popularity, vote_average, vote_count FROM title_index
  WHERE coalesce(type, backdrop_path, original_language, original_title, overview, poster_path, release_date, title,
                 original_name, first_air_date, name) IS NULL
    AND adult IS NULL AND video IS NULL AND genre_ids IS NULL AND origin_country IS NULL
),
repaired AS (
  SELECT f.* REPLACE (t.popularity AS popularity, t.vote_average AS vote_average, t.vote_count AS vote_count)
  FROM thin t JOIN folded f USING (id)
)
SELECT * FROM repaired
UNION ALL BY NAME
SELECT * FROM title_index WHERE id NOT IN (SELECT id FROM repaired)
