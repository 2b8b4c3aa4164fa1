WITH clicks AS (
  SELECT ip, user_agent, day, min(day) OVER (PARTITION BY ip, user_agent) AS first_day
  FROM {parse_access_log}
  WHERE reject_reason IS NULL
    AND (url = '/' OR starts_with(url, '/article') OR starts_with(url, '/about') OR starts_with(url, '/stat'))
)
SELECT first_day, day, count(DISTINCT (ip, user_agent)) AS visitors, count(*) AS clicks FROM clicks GROUP BY 1, 2
