-- For each seed keyword, how many distinct tweets contain it; 0 when none.
WITH k AS (
  SELECT DISTINCT unnest(CAST(json_extract(body, '$.queries') AS JSON[]))->>'$.keyword' AS keyword
  FROM loader_files WHERE kind = 'queries' AND json_valid(body)
)
SELECT k.keyword, count(DISTINCT t.id_str)::BIGINT AS tweets
FROM k LEFT JOIN tweet_export t ON contains(coalesce(t.retweeted_status.text, t.text), k.keyword)
WHERE k.keyword IS NOT NULL AND length(k.keyword) > 0
GROUP BY k.keyword
