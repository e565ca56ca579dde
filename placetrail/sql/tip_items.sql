-- One row per element of tips.items in decodable tip envelopes.
WITH t AS (
  SELECT seq, body->>'$.venueId' AS venueid, CAST(json_extract(body, '$.tips.items') AS JSON[]) AS items
  FROM envelopes
  WHERE kind = 'tips' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'tips')
), i AS (
  SELECT seq, venueid, unnest(range(len(items))) AS pos, items FROM t WHERE items IS NOT NULL
)
SELECT seq, CAST(pos AS INTEGER) AS pos, items[pos + 1]->>'$.id' AS tipid,
  timezone('UTC', to_timestamp(CAST(items[pos + 1]->>'$.createdAt' AS BIGINT))) AS created_at,
  items[pos + 1]->>'$.text' AS message, venueid, items[pos + 1]->>'$.user.id' AS userid
FROM i
