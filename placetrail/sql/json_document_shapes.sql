-- One row per loader file: valid JSON or not, top-level key count and list length.
SELECT file_id, kind, json_valid(body) AS ok,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN len(json_keys(body)) END::INTEGER AS top_keys,
  CASE WHEN json_valid(body) THEN
    CASE kind
      WHEN 'places' THEN json_array_length(json_extract(body, '$.places'))
      WHEN 'queries' THEN json_array_length(json_extract(body, '$.queries'))
      WHEN 'fb_posts' THEN json_array_length(json_extract(body, '$.data'))
      WHEN 'fb_comments' THEN json_array_length(json_extract(body, '$.data'))
      WHEN 'fq_tips' THEN json_array_length(json_extract(body, '$.tips.items'))
      WHEN 'fq_photos' THEN json_array_length(json_extract(body, '$.photos.items'))
    END
  END::INTEGER AS list_len
FROM loader_files
