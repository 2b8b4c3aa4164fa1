WITH weblog_lines AS (
  SELECT topic, "partition", "offset", decode(value) AS line
  FROM log_messages WHERE topic IN ('weblog.main', 'weblog.mobile')
),
with_fields AS (SELECT CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS flds FROM weblog_lines WHERE line IS NOT NULL),
times AS (SELECT DISTINCT flds[2] AS time_text FROM with_fields WHERE len(flds) >= 2)
SELECT time_text, strftime(CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END, '%Y%m%d%H%M%S') AS compact FROM times
