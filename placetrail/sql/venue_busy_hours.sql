-- Head counts by venue, weekday and hour in Thai time, beside the venue's popular interval of that day.
WITH snapshots AS (
  SELECT body->>'$.venueId' AS venueid, CAST(body->>'$.hereNow.count' AS BIGINT) AS n,
    timezone('UTC', received_at) + INTERVAL 7 HOUR AS seen
  FROM envelopes
  WHERE kind = 'checkin' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND body->>'$.venueId' IS NOT NULL AND CAST(body->>'$.hereNow.count' AS BIGINT) >= 0
), frames AS (
  SELECT file_id, parent_id AS venueid, unnest(range(len(tfs))) AS tpos, tfs
  FROM (SELECT *, CAST(json_extract(body, '$.popular.timeframes') AS JSON[]) AS tfs
        FROM loader_files WHERE kind = 'fq_hours' AND json_valid(body))
  WHERE tfs IS NOT NULL
), days AS (
  SELECT venueid, file_id, tpos, CAST(unnest(CAST(json_extract(tfs[tpos + 1], '$.days') AS JSON[])) AS INTEGER) AS day,
    json_extract(tfs[tpos + 1], '$.open[0]') AS o
  FROM frames
), hours AS (
  SELECT venueid, day, arg_min(o->>'$.start', (file_id, tpos)) AS s, arg_min(o->>'$.end', (file_id, tpos)) AS e
  FROM days WHERE o IS NOT NULL GROUP BY venueid, day
), counted AS (
  SELECT venueid, CAST(isodow(seen) AS INTEGER) AS day, CAST(hour(seen) AS INTEGER) AS hour,
    count(*) AS snapshots, avg(n) AS mean_count, max(n) AS max_count
  FROM snapshots GROUP BY ALL
)
SELECT c.*, CASE WHEN e > s THEN lpad(CAST(hour AS VARCHAR), 2, '0') || '00' >= s AND lpad(CAST(hour AS VARCHAR), 2, '0') || '00' < e
  ELSE lpad(CAST(hour AS VARCHAR), 2, '0') || '00' >= s END AS popular
FROM counted c LEFT JOIN hours USING (venueid, day)
