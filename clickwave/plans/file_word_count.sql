WITH split_lines AS (
  SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS batch_start,
         CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
  FROM text_lines WHERE value IS NOT NULL
),
tokens AS (SELECT batch_start, toks[i] AS word FROM split_lines, range(1, len(toks) + 1) r(i))
SELECT batch_start, word, count(*) AS count FROM tokens GROUP BY 1, 2
