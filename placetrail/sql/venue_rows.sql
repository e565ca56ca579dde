-- One row per decodable venue envelope: id, own point and first category id.
SELECT seq, body->>'$.venue.id' AS venueid,
  CAST(body->>'$.venue.location.lat' AS DOUBLE) AS lat, CAST(body->>'$.venue.location.lng' AS DOUBLE) AS lng,
  body->>'$.venue.categories[0].id' AS cateid
FROM envelopes
WHERE kind = 'venue' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND list_contains(json_keys(body), 'venue')
