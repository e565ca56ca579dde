-- One row per category id among venue bodies' first categories, named from its first sighting.
SELECT cateid, arg_min(name, seq) AS name
FROM (
  SELECT seq, body->>'$.venue.categories[0].id' AS cateid, body->>'$.venue.categories[0].name' AS name
  FROM envelopes
  WHERE kind = 'venue' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'venue')
)
WHERE cateid IS NOT NULL
GROUP BY cateid
