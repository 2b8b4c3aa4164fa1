SELECT c.day, strptime(string_split(m.line, ',')[2], '%Y-%m-%d %H:%M:%S') AS clicked_at, c.topic, c.ip, string_split(string_split(m.line, ',')[3], ' ')[2] AS url,
  c.url_type, c.article_id, c.status_code, c.user_agent, c.terminal_type, c.browser, c.region
FROM (SELECT DISTINCT * FROM {clean_click_log}) c
JOIN (
  SELECT topic, "partition", "offset", decode(value) AS line FROM log_messages
  QUALIFY row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") = 1
) m USING (topic, "partition", "offset")
