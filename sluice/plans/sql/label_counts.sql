WITH c AS (SELECT coalesce(sentiment, '') AS sentiment, count(*) AS n FROM posts GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, sentiment) - 1 AS DOUBLE) AS sentiment_label, n AS count FROM c
