-- Keywords with no exact gazetteer match, paired with TH entries (with a point) whose trimmed,
-- lower-cased name starts with the trimmed, lower-cased keyword.
WITH k AS (
  SELECT DISTINCT body->>'$.keyword' AS keyword
  FROM envelopes
  WHERE kind = 'place' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'keyword')
), n AS (
  SELECT gaz_id, lower(trim(unnest(list_prepend(name, coalesce(aliases, []))))) AS key
  FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL
), exact AS (
  SELECT DISTINCT k.keyword FROM k JOIN n ON lower(trim(k.keyword)) = n.key WHERE n.key <> ''
)
SELECT k.keyword, g.gaz_id, g.name, g.rank
FROM k JOIN gazetteer g
  ON g.country = 'TH' AND g.lat IS NOT NULL AND g.lng IS NOT NULL AND lower(trim(g.name)) <> ''
  AND starts_with(lower(trim(g.name)), lower(trim(k.keyword)))
WHERE k.keyword IS NOT NULL AND trim(k.keyword) <> '' AND k.keyword NOT IN (SELECT keyword FROM exact)
