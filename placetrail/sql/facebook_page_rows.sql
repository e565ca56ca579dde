-- One row per page id of valid page files, from the first file.
SELECT body->>'$.id' AS pageid, arg_min(parent_id, file_id) AS query_id
FROM loader_files WHERE kind = 'fb_page' AND json_valid(body) AND body->>'$.id' IS NOT NULL
GROUP BY 1
