-- Comments of valid comment files, first file and position per comment id.
WITH f AS (
  SELECT file_id, parent_id, CAST(json_extract(body, '$.data') AS JSON[]) AS items
  FROM loader_files WHERE kind = 'fb_comments' AND json_valid(body)
), i AS (
  SELECT file_id, parent_id, unnest(range(len(items))) AS pos, items FROM f WHERE items IS NOT NULL
), c AS (
  SELECT file_id, pos, items[pos + 1]->>'$.id' AS commentid,
    CAST(strptime(items[pos + 1]->>'$.created_time', '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS created_at,
    items[pos + 1]->>'$.message' AS message, parent_id AS postid, items[pos + 1]->>'$.from.id' AS userid
  FROM i
)
SELECT commentid, arg_min(created_at, (file_id, pos)) AS created_at, arg_min(message, (file_id, pos)) AS message,
  arg_min(postid, (file_id, pos)) AS postid, arg_min(userid, (file_id, pos)) AS userid
FROM c WHERE commentid IS NOT NULL GROUP BY commentid
