WITH weblog_lines AS (
  SELECT topic, "partition", "offset", decode(value) AS line
  FROM log_messages WHERE topic IN ('weblog.main', 'weblog.mobile')
),
with_fields AS (SELECT *, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS flds FROM weblog_lines WHERE line IS NOT NULL)
SELECT topic, "partition", "offset", flds AS fields, CAST(len(flds) AS INTEGER) AS n_fields FROM with_fields
