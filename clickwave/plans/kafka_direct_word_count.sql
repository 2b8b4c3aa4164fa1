WITH notes AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 5000000) * 5) AS batch_start,
         CASE WHEN decode(value) IS NULL THEN NULL WHEN decode(value) = '' THEN [''] WHEN regexp_replace(decode(value), ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(decode(value), ' +$', ''), ' ') END AS toks
  FROM log_messages WHERE topic = 'notes' AND value IS NOT NULL
),
tokens AS (SELECT batch_start, toks[i] AS word FROM notes, range(1, len(toks) + 1) r(i))
SELECT batch_start, word, count(*) AS count FROM tokens GROUP BY 1, 2
