-- One entry per keyword: the best-ranked exact match (ties by gaz_id), else the best completion.
WITH k AS (
  SELECT DISTINCT body->>'$.keyword' AS keyword
  FROM envelopes
  WHERE kind = 'place' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'keyword')
), n AS (
  SELECT gaz_id, rank, lat, lng, lower(trim(unnest(list_prepend(name, coalesce(aliases, []))))) AS key
  FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL
), exact AS (
  SELECT DISTINCT k.keyword, n.gaz_id, n.rank, n.lat, n.lng
  FROM k JOIN n ON lower(trim(k.keyword)) = n.key
  WHERE k.keyword IS NOT NULL AND trim(k.keyword) <> '' AND n.key <> ''
), comp AS (
  SELECT k.keyword, g.gaz_id, g.rank, g.lat, g.lng
  FROM k JOIN gazetteer g
    ON g.country = 'TH' AND g.lat IS NOT NULL AND g.lng IS NOT NULL AND lower(trim(g.name)) <> ''
    AND starts_with(lower(trim(g.name)), lower(trim(k.keyword)))
  WHERE k.keyword IS NOT NULL AND trim(k.keyword) <> '' AND k.keyword NOT IN (SELECT keyword FROM exact)
), allc AS (SELECT * FROM exact UNION ALL SELECT * FROM comp)
SELECT keyword, arg_min(gaz_id, (rank, gaz_id)) AS gaz_id, arg_min(lat, (rank, gaz_id)) AS lat,
  arg_min(lng, (rank, gaz_id)) AS lng
FROM allc GROUP BY keyword
