-- use: stopwords
SELECT post_id, sentiment, content,
  lower(replace(regexp_replace(translate(content, '!"#$%&''()*+,-./:;<=>?@[\]^_{|}~', ''), '[^\x00-\x7F]', '', 'g'), '""', '')) AS cleaned_content
FROM no_stop
