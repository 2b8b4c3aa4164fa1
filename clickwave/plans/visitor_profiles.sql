WITH clicks AS (
  SELECT c.*, m.url, m.clicked_at
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy FROM {clean_click_log}) c
  JOIN (
    SELECT topic, "partition", "offset", url, strptime(string_split(line, ',')[2], '%Y-%m-%d %H:%M:%S') AS clicked_at,
      row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy
    FROM {parse_access_log} WHERE reject_reason IS NULL
  ) m USING (topic, "partition", "offset", copy)
),
favourites AS (
  SELECT ip, user_agent, arg_min(article_id, (-n, article_id)) AS favourite_article
  FROM (SELECT ip, user_agent, article_id, count(*) AS n FROM clicks WHERE url_type = 2 GROUP BY ALL) GROUP BY ALL
)
SELECT ip, user_agent, min(clicked_at) AS first_click_at, max(clicked_at) AS last_click_at, count(*) AS clicks, count(DISTINCT day) AS active_days,
  arg_max(url, (clicked_at, url)) AS last_url, any_value(favourite_article) AS favourite_article,
  any_value(terminal_type) AS terminal_type, any_value(browser) AS browser, any_value(region) AS region
FROM clicks LEFT JOIN favourites USING (ip, user_agent) GROUP BY ip, user_agent
