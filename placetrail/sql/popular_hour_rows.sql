-- One row per (venue, day) of popular timeframes, from each timeframe's first open interval.
WITH f AS (
  SELECT file_id, parent_id AS venueid, CAST(json_extract(body, '$.popular.timeframes') AS JSON[]) AS tfs
  FROM loader_files WHERE kind = 'fq_hours' AND json_valid(body)
), t AS (
  SELECT file_id, venueid, unnest(range(len(tfs))) AS tpos, tfs FROM f WHERE tfs IS NOT NULL
), d AS (
  SELECT file_id, venueid, tpos, CAST(unnest(CAST(json_extract(tfs[tpos + 1], '$.days') AS JSON[])) AS INTEGER) AS day,
    tfs[tpos + 1]->>'$.open[0].start' AS "start", tfs[tpos + 1]->>'$.open[0].end' AS "end",
    json_extract(tfs[tpos + 1], '$.open[0]') AS first_open
  FROM t
)
SELECT venueid, day, arg_min("start", (file_id, tpos)) AS "start", arg_min("end", (file_id, tpos)) AS "end"
FROM d WHERE first_open IS NOT NULL AND venueid IS NOT NULL AND day IS NOT NULL
GROUP BY venueid, day
