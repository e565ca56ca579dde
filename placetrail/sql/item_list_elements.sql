-- One row per element of twitter[].tweets[], tips.items[] and photos.items[] of decodable bodies.
WITH ok AS (
  SELECT seq, kind, body FROM envelopes
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND (
    (kind = 'tweets' AND list_contains(json_keys(body), 'twitter'))
    OR (kind = 'tips' AND list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'tips'))
    OR (kind = 'photos' AND list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'photos')))
), groups AS (
  SELECT seq, unnest(range(len(g))) AS group_pos, g
  FROM (SELECT seq, CAST(json_extract(body, '$.twitter') AS JSON[]) AS g FROM ok WHERE kind = 'tweets') WHERE g IS NOT NULL
), tw AS (
  SELECT seq, group_pos, g[group_pos + 1]->>'$.query.id' AS parent,
    CAST(json_extract(g[group_pos + 1], '$.tweets') AS JSON[]) AS ts FROM groups
), tw_items AS (
  SELECT seq, 'tweets' AS kind, group_pos, unnest(range(len(ts))) AS pos, parent, ts FROM tw WHERE ts IS NOT NULL
), fq AS (
  SELECT seq, kind, body->>'$.venueId' AS parent,
    CAST(json_extract(body, CASE kind WHEN 'tips' THEN '$.tips.items' ELSE '$.photos.items' END) AS JSON[]) AS items
  FROM ok WHERE kind IN ('tips', 'photos')
), fq_items AS (
  SELECT seq, kind, 0 AS group_pos, unnest(range(len(items))) AS pos, parent, items FROM fq WHERE items IS NOT NULL
)
SELECT seq, kind, CAST(group_pos AS INTEGER) AS group_pos, CAST(pos AS INTEGER) AS pos, parent,
  ts[pos + 1]->>'$.id_str' AS item_id
FROM tw_items
UNION ALL
SELECT seq, kind, CAST(group_pos AS INTEGER), CAST(pos AS INTEGER), parent, items[pos + 1]->>'$.id' FROM fq_items
