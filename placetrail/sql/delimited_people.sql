-- name,age lines: name before the first comma, age the trimmed second field as an INT.
SELECT line_no, split_part(value, ',', 1) AS name,
  CASE WHEN regexp_matches(trim(split_part(value, ',', 2)), '^[+-]?[0-9]+$')
       THEN TRY_CAST(trim(split_part(value, ',', 2)) AS INTEGER) END AS age
FROM people_lines
WHERE strpos(value, ',') > 0
