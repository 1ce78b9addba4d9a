src AS (SELECT *, CAST(NULL AS VARCHAR) AS path FROM acc),
