SELECT DISTINCT feed, requested_page AS page,
  CASE feed WHEN 'movie' THEN 'https://api.themoviedb.org/3/movie/now_playing?language=en-US&page=' || requested_page
            WHEN 'tvseries' THEN 'https://api.themoviedb.org/3/tv/airing_today?language=en-US&page=' || requested_page
            ELSE 'https://footapi7.p.rapidapi.com/api/rankings/fifa' END AS url,
  CASE feed WHEN 'sport_ranking' THEN ['x-rapidapi-key', 'x-rapidapi-host'] ELSE ['accept', 'Authorization'] END AS headers
FROM feed_responses WHERE feed IN ('movie', 'tvseries', 'sport_ranking')
