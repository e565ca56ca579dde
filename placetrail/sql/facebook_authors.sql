-- One author per comment from.id, named from its first file and position.
WITH f AS (
  SELECT file_id, CAST(json_extract(body, '$.data') AS JSON[]) AS items
  FROM loader_files WHERE kind = 'fb_comments' AND json_valid(body)
), i AS (
  SELECT file_id, unnest(range(len(items))) AS pos, items FROM f WHERE items IS NOT NULL
)
SELECT userid, arg_min(name, (file_id, pos)) AS name
FROM (SELECT file_id, pos, items[pos + 1]->>'$.from.id' AS userid, items[pos + 1]->>'$.from.name' AS name FROM i)
WHERE userid IS NOT NULL GROUP BY userid
