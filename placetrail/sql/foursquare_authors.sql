-- One author per user id over tip and photo items, from its first item; full name and gender.
WITH ok AS (
  SELECT seq, kind, body FROM envelopes
  WHERE kind IN ('tips', 'photos') AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), kind)
), lists AS (
  SELECT seq, CAST(json_extract(body, CASE kind WHEN 'tips' THEN '$.tips.items' ELSE '$.photos.items' END) AS JSON[]) AS items
  FROM ok
), i AS (
  SELECT seq, unnest(range(len(items))) AS pos, items FROM lists WHERE items IS NOT NULL
), u AS (
  SELECT seq, pos, items[pos + 1]->>'$.user.id' AS userid,
    CASE WHEN items[pos + 1]->>'$.user.lastName' IS NULL THEN items[pos + 1]->>'$.user.firstName'
         ELSE (items[pos + 1]->>'$.user.firstName') || ' ' || (items[pos + 1]->>'$.user.lastName') END AS name,
    items[pos + 1]->>'$.user.gender' AS gender
  FROM i
)
SELECT userid, arg_min(name, (seq, pos)) AS name, arg_min(gender, (seq, pos)) AS gender
FROM u WHERE userid IS NOT NULL GROUP BY userid
