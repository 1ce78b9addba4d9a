fold_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY o1, o2, o3, o4, o5) AS rn_first,
    row_number() OVER (PARTITION BY id ORDER BY o1 DESC, o2 DESC, o3 DESC, o4 DESC, o5 DESC) AS rn_last
  FROM fold_in
),
folded AS (
  SELECT f.id, f.type, f.adult, f.backdrop_path, f.genre_ids, f.original_language, f.original_title,
         f.overview, l.popularity, f.poster_path, f.release_date, f.title, f.video, l.vote_average,
         l.vote_count, f.origin_country, f.original_name, f.first_air_date, f.name
  FROM (SELECT * FROM fold_ranked WHERE rn_first = 1) f
  JOIN (SELECT * FROM fold_ranked WHERE rn_last = 1) l USING (id)
),
