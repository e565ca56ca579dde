-- Every (tweet, seed keyword) where some document of the tweet contains the keyword exactly.
WITH k AS (
  SELECT DISTINCT unnest(CAST(json_extract(body, '$.queries') AS JSON[]))->>'$.keyword' AS keyword
  FROM loader_files WHERE kind = 'queries' AND json_valid(body)
)
SELECT DISTINCT t.id_str, k.keyword
FROM tweet_export t JOIN k ON contains(coalesce(t.retweeted_status.text, t.text), k.keyword)
WHERE k.keyword IS NOT NULL AND length(k.keyword) > 0
