-- Distinct non-blank place keywords paired with gazetteer entries (with a point) whose name or
-- alias, trimmed and lower-cased, equals the keyword trimmed and lower-cased.
WITH k AS (
  SELECT DISTINCT body->>'$.keyword' AS keyword
  FROM envelopes
  WHERE kind = 'place' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'keyword')
), n AS (
  SELECT gaz_id, rank, lat, lng, lower(trim(unnest(list_prepend(name, coalesce(aliases, []))))) AS key
  FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT DISTINCT k.keyword, n.gaz_id, n.rank, n.lat, n.lng
FROM k JOIN n ON lower(trim(k.keyword)) = n.key
WHERE k.keyword IS NOT NULL AND trim(k.keyword) <> '' AND n.key <> ''
