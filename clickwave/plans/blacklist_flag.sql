WITH keyed AS (
  SELECT line_id, (CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END)[2] AS name, value FROM name_lines
)
SELECT line_id, name, value, name IN (SELECT name FROM blocked_names) AS blocked
FROM keyed WHERE name IS NOT NULL
