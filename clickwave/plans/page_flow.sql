WITH clicks AS (
  SELECT DISTINCT ip, user_agent, url, strptime(string_split(line, ',')[2], '%Y-%m-%d %H:%M:%S') AS clicked_at
  FROM {parse_access_log}
  WHERE reject_reason IS NULL
    AND (url = '/' OR starts_with(url, '/article') OR starts_with(url, '/about') OR starts_with(url, '/stat'))
),
ordered AS (
  SELECT url,
    CASE WHEN clicked_at - lag(clicked_at) OVER visitor <= INTERVAL 30 MINUTE THEN lag(url) OVER visitor ELSE '' END AS from_url,
    coalesce(lead(clicked_at) OVER visitor - clicked_at > INTERVAL 30 MINUTE, true) AS ends
  FROM clicks WINDOW visitor AS (PARTITION BY ip, user_agent ORDER BY clicked_at, url)
)
SELECT from_url, to_url, count(*) AS moves
FROM (SELECT from_url, url AS to_url FROM ordered UNION ALL SELECT url, '' FROM ordered WHERE ends)
GROUP BY ALL
