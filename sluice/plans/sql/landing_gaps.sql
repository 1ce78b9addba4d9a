-- use: messages
WITH swept AS (
  SELECT DISTINCT type, CAST(floor((epoch_us(message_ts) - 1725148800000000) / 21600000000.0) AS INTEGER) AS sweep FROM acc
),
span AS (SELECT UNNEST(range(min(sweep), max(sweep) + 1)) AS sweep FROM swept),
expected AS (SELECT type, CAST(sweep AS INTEGER) AS sweep FROM span, (VALUES ('movie'), ('tvseries'), ('sport_ranking')) feeds(type))
SELECT type, sweep, to_timestamp(1725148800 + sweep * 21600) AS sweep_start
FROM expected ANTI JOIN swept USING (type, sweep)
