WITH split_lines AS (
  SELECT line_id, CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks FROM text_lines WHERE value IS NOT NULL
),
tokens AS (
  SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
  FROM split_lines, range(1, len(toks) + 1) r(i)
)
SELECT word, count(*) AS count FROM tokens GROUP BY word
