WITH weblog_lines AS (
  SELECT topic, "partition", "offset", decode(value) AS line
  FROM log_messages WHERE topic IN ('weblog.main', 'weblog.mobile')
),
with_fields AS (SELECT CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS flds FROM weblog_lines WHERE line IS NOT NULL)
SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255 THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM (SELECT DISTINCT flds[1] AS ip FROM with_fields WHERE len(flds) >= 1)
