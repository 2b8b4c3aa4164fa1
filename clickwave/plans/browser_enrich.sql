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
agents AS (SELECT DISTINCT user_agent FROM parsed WHERE reject_reason IS NULL),
agent_browser AS (
  SELECT a.user_agent, arg_min(r.browser, r.priority) AS browser
  FROM agents a JOIN agent_rules r ON regexp_matches(a.user_agent, r.pattern)
  GROUP BY a.user_agent
)
SELECT a.user_agent, coalesce(b.browser, 'Unknown') AS browser FROM agents a LEFT JOIN agent_browser b ON a.user_agent = b.user_agent
