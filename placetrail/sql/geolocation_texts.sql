-- Distinct 'lat,lng' texts of place requests and starter place lists, parsed and checked.
WITH raw AS (
  SELECT body->>'$.geolocation' AS raw FROM envelopes
  WHERE kind = 'place' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'keyword')
  UNION
  SELECT unnest(CAST(json_extract(body, '$.places') AS JSON[]))->>'$.geolocation' FROM loader_files
  WHERE kind = 'places' AND json_valid(body)
), parts AS (
  SELECT DISTINCT raw, string_split(raw, ',') AS p FROM raw WHERE raw IS NOT NULL
), nums AS (
  SELECT raw, len(p) = 2 AS two,
    CASE WHEN len(p) = 2 AND regexp_matches(trim(p[1]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(p[1]) AS DOUBLE) END AS lat,
    CASE WHEN len(p) = 2 AND regexp_matches(trim(p[2]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(p[2]) AS DOUBLE) END AS lng
  FROM parts
), checked AS (
  SELECT raw, coalesce(two AND lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
    AND abs(lat) <= 90 AND abs(lng) <= 180, false) AS ok, lat, lng FROM nums
)
SELECT raw, ok, CASE WHEN ok THEN lat END AS lat, CASE WHEN ok THEN lng END AS lng FROM checked
