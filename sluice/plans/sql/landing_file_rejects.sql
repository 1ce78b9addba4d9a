-- use: files
SELECT path, reason FROM (
  SELECT path,
    CASE WHEN copy_date IS NULL THEN 'bad_name'
         WHEN content_error = 'not_json' THEN 'not_json'
         WHEN content_error IS NOT NULL OR type <> copy_type THEN 'bad_envelope' END AS reason
  FROM lfc
) WHERE reason IS NOT NULL
