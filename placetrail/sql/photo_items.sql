-- One row per element of photos.items in decodable photo envelopes; the URL is prefix then suffix.
WITH t AS (
  SELECT seq, body->>'$.venueId' AS venueid, CAST(json_extract(body, '$.photos.items') AS JSON[]) AS items
  FROM envelopes
  WHERE kind = 'photos' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'photos')
), i AS (
  SELECT seq, venueid, unnest(range(len(items))) AS pos, items FROM t WHERE items IS NOT NULL
)
SELECT seq, CAST(pos AS INTEGER) AS pos, items[pos + 1]->>'$.id' AS photoid,
  timezone('UTC', to_timestamp(CAST(items[pos + 1]->>'$.createdAt' AS BIGINT))) AS created_at,
  (items[pos + 1]->>'$.prefix') || (items[pos + 1]->>'$.suffix') AS photo, venueid,
  items[pos + 1]->>'$.user.id' AS userid
FROM i
