WITH weblog_lines AS (
  SELECT topic, "partition", "offset", decode(value) AS line
  FROM log_messages WHERE topic IN ('weblog.main', 'weblog.mobile')
),
with_fields AS (SELECT CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS flds FROM weblog_lines WHERE line IS NOT NULL),
requests AS (SELECT DISTINCT flds[3] AS request FROM with_fields WHERE len(flds) >= 3),
urls AS (SELECT DISTINCT (CASE WHEN request IS NULL THEN NULL WHEN request = '' THEN [''] WHEN regexp_replace(request, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(request, ' +$', ''), ' ') END)[2] AS url FROM requests)
SELECT url, CASE WHEN regexp_full_match((CASE WHEN url IS NULL THEN NULL WHEN url = '' THEN [''] WHEN regexp_replace(url, '/+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(url, '/+$', ''), '/') END)[3], '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN url IS NULL THEN NULL WHEN url = '' THEN [''] WHEN regexp_replace(url, '/+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(url, '/+$', ''), '/') END)[3] AS INTEGER) END AS article_id
FROM urls WHERE url IS NOT NULL AND (CASE WHEN url = '/' THEN 1 WHEN starts_with(url, '/article') THEN 2 WHEN starts_with(url, '/about') THEN 3 WHEN starts_with(url, '/stat') THEN 4 ELSE 0 END) = 2
