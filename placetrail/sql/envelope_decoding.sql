-- Every envelope: whether it decodes, the reason when it does not, and its record count.
WITH e AS (
  SELECT seq, kind, body, CASE WHEN json_valid(body) THEN body END AS vbody,
    CASE
      WHEN body IS NULL THEN 'null body'
      WHEN NOT json_valid(body) THEN 'bad json'
      WHEN kind NOT IN ('place', 'venue', 'tweets', 'checkin', 'tips', 'photos') THEN 'unknown kind'
      WHEN json_type(body) <> 'OBJECT' THEN 'missing field'
      WHEN kind = 'place' AND NOT list_contains(json_keys(body), 'keyword') THEN 'missing field'
      WHEN kind = 'venue' AND NOT list_contains(json_keys(body), 'venue') THEN 'missing field'
      WHEN kind = 'tweets' AND NOT list_contains(json_keys(body), 'twitter') THEN 'missing field'
      WHEN kind = 'checkin' AND NOT (list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'hereNow')) THEN 'missing field'
      WHEN kind = 'tips' AND NOT (list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'tips')) THEN 'missing field'
      WHEN kind = 'photos' AND NOT (list_contains(json_keys(body), 'venueId') AND list_contains(json_keys(body), 'photos')) THEN 'missing field'
    END AS reason
  FROM envelopes
)
SELECT seq, kind, reason IS NULL AS ok, reason,
  CASE WHEN reason IS NOT NULL THEN NULL
       WHEN kind IN ('place', 'venue', 'checkin') THEN 1
       WHEN kind = 'tips' THEN coalesce(json_array_length(json_extract(vbody, '$.tips.items')), 0)
       WHEN kind = 'photos' THEN coalesce(json_array_length(json_extract(vbody, '$.photos.items')), 0)
       WHEN kind = 'tweets' THEN coalesce((
         SELECT sum(coalesce(json_array_length(json_extract(g, '$.tweets')), 0))
         FROM (SELECT unnest(CAST(json_extract(vbody, '$.twitter') AS JSON[])) AS g)), 0)
  END::BIGINT AS items
FROM e
