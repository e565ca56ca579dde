-- One row per photo id: its first occurrence by (seq, position) with that copy's suffix and user.
WITH t AS (
  SELECT seq, CAST(json_extract(body, '$.photos.items') AS JSON[]) AS items
  FROM envelopes
  WHERE kind = 'photos' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'photos')
), i AS (
  SELECT seq, unnest(range(len(items))) AS pos, items FROM t WHERE items IS NOT NULL
), p AS (
  SELECT seq, CAST(pos AS INTEGER) AS pos, items[pos + 1]->>'$.id' AS photoid, items[pos + 1]->>'$.suffix' AS suffix,
    items[pos + 1]->>'$.user.id' AS userid
  FROM i
)
SELECT photoid, arg_min(seq, (seq, pos)) AS seq, arg_min(pos, (seq, pos)) AS pos,
  arg_min(suffix, (seq, pos)) AS suffix, arg_min(userid, (seq, pos)) AS userid
FROM p WHERE photoid IS NOT NULL GROUP BY photoid
