-- Posts of valid post files, first file and position per post id.
WITH f AS (
  SELECT file_id, parent_id, CAST(json_extract(body, '$.data') AS JSON[]) AS items
  FROM loader_files WHERE kind = 'fb_posts' AND json_valid(body)
), i AS (
  SELECT file_id, parent_id, unnest(range(len(items))) AS pos, items FROM f WHERE items IS NOT NULL
), p AS (
  SELECT file_id, pos, items[pos + 1]->>'$.id' AS postid,
    CAST(strptime(items[pos + 1]->>'$.created_time', '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS created_at,
    items[pos + 1]->>'$.message' AS message, parent_id AS pageid
  FROM i
)
SELECT postid, arg_min(created_at, (file_id, pos)) AS created_at, arg_min(message, (file_id, pos)) AS message,
  arg_min(pageid, (file_id, pos)) AS pageid
FROM p WHERE postid IS NOT NULL GROUP BY postid
