WITH clicks AS (
  SELECT ip, user_agent, url, strptime(string_split(line, ',')[2], '%Y-%m-%d %H:%M:%S') AS clicked_at
  FROM {parse_access_log}
  WHERE reject_reason IS NULL
    AND (url = '/' OR starts_with(url, '/article') OR starts_with(url, '/about') OR starts_with(url, '/stat'))
),
paused AS (
  SELECT *, coalesce(clicked_at - lag(clicked_at) OVER (PARTITION BY ip, user_agent ORDER BY clicked_at) > INTERVAL 30 MINUTE, true) AS starts FROM clicks
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY ip, user_agent ORDER BY clicked_at ROWS UNBOUNDED PRECEDING) AS visit FROM paused
),
visits AS (
  SELECT *, min(clicked_at) OVER (PARTITION BY ip, user_agent, visit) AS first_at FROM numbered
)
SELECT ip, user_agent, min(clicked_at) AS started_at, max(clicked_at) AS ended_at, count(*) AS clicks,
  min(url) FILTER (clicked_at = first_at) AS entry_url
FROM visits GROUP BY ip, user_agent, visit
