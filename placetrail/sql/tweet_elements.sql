-- Every tweet element of decodable tweet bodies, typed; repeats kept.
WITH ok AS (
  SELECT seq, body FROM envelopes
  WHERE kind = 'tweets' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'twitter')
), groups AS (
  SELECT seq, unnest(range(len(g))) AS group_pos, g
  FROM (SELECT seq, CAST(json_extract(body, '$.twitter') AS JSON[]) AS g FROM ok) WHERE g IS NOT NULL
), tw AS (
  SELECT seq, group_pos, g[group_pos + 1]->>'$.query.id' AS query_id,
    CAST(json_extract(g[group_pos + 1], '$.tweets') AS JSON[]) AS ts FROM groups
), items AS (
  SELECT seq, group_pos, unnest(range(len(ts))) AS pos, query_id, ts FROM tw WHERE ts IS NOT NULL
), t AS (
  SELECT seq, group_pos, pos, query_id, ts[pos + 1] AS j FROM items
)
SELECT seq, CAST(group_pos AS INTEGER) AS group_pos, CAST(pos AS INTEGER) AS pos, j->>'$.id_str' AS id,
  CASE WHEN regexp_matches(j->>'$.created_at', '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
       THEN timezone('UTC', try_strptime(j->>'$.created_at', '%a %b %d %H:%M:%S %z %Y')) END AS created_at,
  j->>'$.text' AS text,
  coalesce(json_extract_string(j, '$.entities.hashtags[*].text'), []) AS hashtags,
  TRY_CAST(j->>'$.coordinates.coordinates[1]' AS DOUBLE) AS lat,
  TRY_CAST(j->>'$.coordinates.coordinates[0]' AS DOUBLE) AS lng,
  TRY_CAST(j->>'$.favorite_count' AS BIGINT) AS favorite_count,
  j->>'$.user.id_str' AS tw_user_id, query_id
FROM t
