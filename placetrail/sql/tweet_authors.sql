-- One author per user id among tweet elements, from its first occurrence.
WITH ok AS (
  SELECT seq, body FROM envelopes
  WHERE kind = 'tweets' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'twitter')
), groups AS (
  SELECT seq, unnest(range(len(g))) AS group_pos, g
  FROM (SELECT seq, CAST(json_extract(body, '$.twitter') AS JSON[]) AS g FROM ok) WHERE g IS NOT NULL
), tw AS (
  SELECT seq, group_pos, CAST(json_extract(g[group_pos + 1], '$.tweets') AS JSON[]) AS ts FROM groups
), items AS (
  SELECT seq, group_pos, unnest(range(len(ts))) AS pos, ts FROM tw WHERE ts IS NOT NULL
), u AS (
  SELECT seq, group_pos, pos, ts[pos + 1]->>'$.user.id_str' AS id, ts[pos + 1]->>'$.user.name' AS name,
    ts[pos + 1]->>'$.user.screen_name' AS screen_name FROM items
)
SELECT id, arg_min(name, (seq, group_pos, pos)) AS name, arg_min(screen_name, (seq, group_pos, pos)) AS screen_name
FROM u WHERE id IS NOT NULL GROUP BY id
