-- Brute force: every pair of venues (first valid location each) at most 100 m apart.
WITH v AS (
  SELECT seq, body->>'$.venue.id' AS venueid,
    CAST(body->>'$.venue.location.lat' AS DOUBLE) AS lat, CAST(body->>'$.venue.location.lng' AS DOUBLE) AS lng
  FROM envelopes
  WHERE kind = 'venue' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'venue')
), p AS (
  SELECT venueid, arg_min(lat, seq) AS lat, arg_min(lng, seq) AS lng
  FROM v
  WHERE venueid IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
    AND abs(lat) <= 90 AND abs(lng) <= 180
  GROUP BY venueid
), d AS (
  SELECT a.venueid AS venue_a, b.venueid AS venue_b,
    2 * 6371009.0 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS metres
  FROM p a JOIN p b ON a.venueid < b.venueid
)
SELECT venue_a, venue_b, metres FROM d WHERE metres <= 100
