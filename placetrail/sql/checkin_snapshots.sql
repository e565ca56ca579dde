-- One snapshot per decodable check-in envelope with a venue id and a head count.
SELECT seq, body->>'$.venueId' AS venueid, timezone('UTC', received_at) AS created_at,
  CAST(body->>'$.hereNow.count' AS BIGINT) AS count
FROM envelopes
WHERE kind = 'checkin' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'hereNow')
  AND body->>'$.venueId' IS NOT NULL AND body->>'$.hereNow.count' IS NOT NULL
