fold_in AS (
  SELECT *, epoch_us(message_ts) AS o1, "partition" AS o2, "offset" AS o3, pos AS o4, '' AS o5
  FROM titles
),
