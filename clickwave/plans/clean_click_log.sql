WITH weblog_lines AS (
  SELECT topic, "partition", "offset", decode(value) AS line
  FROM log_messages WHERE topic IN ('weblog.main', 'weblog.mobile')
),
with_fields AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS flds FROM weblog_lines
),
with_tokens AS (
  SELECT *, CASE WHEN flds[3] IS NULL THEN NULL WHEN flds[3] = '' THEN [''] WHEN regexp_replace(flds[3], ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(flds[3], ' +$', ''), ' ') END AS toks FROM with_fields
),
with_parts AS (
  SELECT *, toks[2] AS url_raw, CASE WHEN toks[2] IS NULL THEN NULL WHEN toks[2] = '' THEN [''] WHEN regexp_replace(toks[2], '/+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(toks[2], '/+$', ''), '/') END AS parts FROM with_tokens
),
checked AS (
  SELECT *,
    starts_with(url_raw, '/article') AS is_article,
    CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS aid,
    CASE WHEN regexp_full_match(flds[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(flds[2], '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(flds[4], '[+-]?[0-9]+') THEN TRY_CAST(flds[4] AS INTEGER) END AS status
  FROM with_parts
),
reasoned AS (
  SELECT *,
    CASE WHEN line IS NULL OR len(flds) < 5 THEN 'fields'
         WHEN len(toks) < 2 THEN 'request'
         WHEN is_article AND aid IS NULL THEN 'article_id'
         WHEN ts IS NULL THEN 'time'
         WHEN status IS NULL THEN 'status' END AS reject_reason
  FROM checked
),
parsed AS (
  SELECT topic, "partition", "offset", line, reject_reason,
    CASE WHEN reject_reason IS NULL THEN flds[1] END AS ip,
    CASE WHEN reject_reason IS NULL THEN strftime(ts, '%Y%m%d') END AS day,
    CASE WHEN reject_reason IS NULL THEN url_raw END AS url,
    CASE WHEN reject_reason IS NULL THEN (CASE WHEN is_article THEN aid ELSE 0 END) END AS article_id,
    CASE WHEN reject_reason IS NULL THEN status END AS status_code,
    CASE WHEN reject_reason IS NULL THEN flds[5] END AS user_agent
  FROM reasoned
),
region_dim AS (
  SELECT CAST(trunc(code) AS INTEGER) AS code, arg_max(name, row_no) AS region
  FROM region_sheet WHERE code IS NOT NULL GROUP BY 1
),
typed_ranges AS (
  SELECT seq, region_code, CASE WHEN regexp_full_match(ip_start, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip_start, '.'), lambda x: CAST(x AS INTEGER))) <= 255 THEN CAST(string_split(ip_start, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip_start, '.')[2] AS BIGINT) * 65536 + CAST(string_split(ip_start, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip_start, '.')[4] AS BIGINT) END AS lo, CASE WHEN regexp_full_match(ip_end, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip_end, '.'), lambda x: CAST(x AS INTEGER))) <= 255 THEN CAST(string_split(ip_end, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip_end, '.')[2] AS BIGINT) * 65536 + CAST(string_split(ip_end, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip_end, '.')[4] AS BIGINT) END AS hi FROM ip_ranges
),
usable AS (
  SELECT t.seq, t.lo, t.hi, d.region
  FROM typed_ranges t LEFT JOIN region_dim d ON t.region_code = d.code
  WHERE t.lo IS NOT NULL AND t.hi IS NOT NULL AND t.lo <= t.hi
),
cuts AS (SELECT lo AS c FROM usable UNION SELECT hi + 1 AS c FROM usable),
segments AS (
  SELECT c AS s_lo, lead(c) OVER (ORDER BY c) - 1 AS s_hi FROM cuts
),
covering AS (
  SELECT s.s_lo, s.s_hi, u.seq, u.region,
    row_number() OVER (PARTITION BY s.s_lo ORDER BY u.hi - u.lo DESC, u.seq DESC) AS rk
  FROM segments s JOIN usable u ON u.lo <= s.s_lo AND u.hi >= s.s_hi
  WHERE s.s_hi IS NOT NULL
),
winners AS (SELECT s_lo, s_hi, seq, region FROM covering WHERE rk = 1),
breaks AS (
  SELECT *, CASE WHEN lag(seq) OVER (ORDER BY s_lo) = seq AND lag(s_hi) OVER (ORDER BY s_lo) = s_lo - 1
                 THEN 0 ELSE 1 END AS brk
  FROM winners
),
grouped AS (SELECT *, sum(brk) OVER (ORDER BY s_lo ROWS UNBOUNDED PRECEDING) AS grp FROM breaks),
range_index AS (
  SELECT min(s_lo) AS lo, max(s_hi) AS hi, any_value(seq) AS seq, any_value(region) AS region
  FROM grouped GROUP BY grp
),
tracked AS (
  SELECT *, CASE WHEN url = '/' THEN 1 WHEN starts_with(url, '/article') THEN 2 WHEN starts_with(url, '/about') THEN 3 WHEN starts_with(url, '/stat') THEN 4 ELSE 0 END AS url_type, CASE WHEN contains(user_agent, 'Android') OR contains(user_agent, 'webOS') OR contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') OR contains(user_agent, 'iPod') OR contains(user_agent, 'BlackBerry') OR contains(user_agent, 'Windows Phone') THEN 1 ELSE 0 END AS terminal_type
  FROM parsed WHERE reject_reason IS NULL
),
tracked_only AS (SELECT * FROM tracked WHERE url_type <> 0),
agents AS (SELECT DISTINCT user_agent FROM tracked_only),
agent_browser AS (
  SELECT a.user_agent, arg_min(r.browser, r.priority) AS browser
  FROM agents a JOIN agent_rules r ON regexp_matches(a.user_agent, r.pattern)
  GROUP BY a.user_agent
),
with_browser AS (
  SELECT t.*, coalesce(b.browser, 'Unknown') AS browser
  FROM tracked_only t LEFT JOIN agent_browser b ON t.user_agent = b.user_agent
),
located AS (
  SELECT a.*, CASE WHEN x.region IS NULL OR regexp_full_match(x.region, '\s*') THEN '未知' ELSE x.region END AS region
  FROM with_browser a LEFT JOIN range_index x ON CASE WHEN regexp_full_match(a.ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(a.ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255 THEN CAST(string_split(a.ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(a.ip, '.')[2] AS BIGINT) * 65536 + CAST(string_split(a.ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(a.ip, '.')[4] AS BIGINT) END BETWEEN x.lo AND x.hi
),
clean AS (
  SELECT topic, "partition", "offset", ip, day, article_id, status_code, url_type, user_agent,
         terminal_type, browser, region
  FROM located
)
SELECT * FROM clean
