WITH weblog_lines AS (
  SELECT topic, "partition", "offset", decode(value) AS line
  FROM log_messages WHERE topic IN ('weblog.main', 'weblog.mobile')
),
with_fields AS (SELECT CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS flds FROM weblog_lines WHERE line IS NOT NULL),
requests AS (SELECT DISTINCT flds[3] AS request FROM with_fields WHERE len(flds) >= 3)
SELECT request, (CASE WHEN request IS NULL THEN NULL WHEN request = '' THEN [''] WHEN regexp_replace(request, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(request, ' +$', ''), ' ') END)[2] AS url FROM requests
