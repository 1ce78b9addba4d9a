upserted AS (
  SELECT coalesce(t.id, f.id) AS id,
    CASE WHEN t.id IS NOT NULL THEN t.type ELSE f.type END AS type,
    CASE WHEN t.id IS NOT NULL THEN t.adult ELSE f.adult END AS adult,
    CASE WHEN t.id IS NOT NULL THEN t.backdrop_path ELSE f.backdrop_path END AS backdrop_path,
    CASE WHEN t.id IS NOT NULL THEN t.genre_ids ELSE f.genre_ids END AS genre_ids,
    CASE WHEN t.id IS NOT NULL THEN t.original_language ELSE f.original_language END AS original_language,
    CASE WHEN t.id IS NOT NULL THEN t.original_title ELSE f.original_title END AS original_title,
    CASE WHEN t.id IS NOT NULL THEN t.overview ELSE f.overview END AS overview,
    CASE WHEN f.id IS NOT NULL THEN f.popularity ELSE t.popularity END AS popularity,
    CASE WHEN t.id IS NOT NULL THEN t.poster_path ELSE f.poster_path END AS poster_path,
    CASE WHEN t.id IS NOT NULL THEN t.release_date ELSE f.release_date END AS release_date,
    CASE WHEN t.id IS NOT NULL THEN t.title ELSE f.title END AS title,
    CASE WHEN t.id IS NOT NULL THEN t.video ELSE f.video END AS video,
    CASE WHEN f.id IS NOT NULL THEN f.vote_average ELSE t.vote_average END AS vote_average,
    CASE WHEN f.id IS NOT NULL THEN f.vote_count ELSE t.vote_count END AS vote_count,
    CASE WHEN t.id IS NOT NULL THEN t.origin_country ELSE f.origin_country END AS origin_country,
    CASE WHEN t.id IS NOT NULL THEN t.original_name ELSE f.original_name END AS original_name,
    CASE WHEN t.id IS NOT NULL THEN t.first_air_date ELSE f.first_air_date END AS first_air_date,
    CASE WHEN t.id IS NOT NULL THEN t.name ELSE f.name END AS name,
    t.id IS NOT NULL AS in_target
  FROM title_index t FULL OUTER JOIN folded f ON t.id = f.id
),
