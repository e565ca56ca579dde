-- People aged 13 to 19 whose name is not 'Deenok' and contains 'a'.
SELECT * FROM (
  SELECT line_no, split_part(value, ',', 1) AS name,
    CASE WHEN regexp_matches(trim(split_part(value, ',', 2)), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(split_part(value, ',', 2)) AS INTEGER) END AS age
  FROM people_lines
  WHERE strpos(value, ',') > 0
)
WHERE age BETWEEN 13 AND 19 AND name IS DISTINCT FROM 'Deenok' AND contains(name, 'a')
