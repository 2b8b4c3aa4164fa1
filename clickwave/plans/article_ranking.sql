SELECT day, article_id, count(*) AS clicks, count(DISTINCT (ip, user_agent)) AS readers,
  rank() OVER (PARTITION BY day ORDER BY count(*) DESC) AS position
FROM {parse_access_log}
WHERE reject_reason IS NULL AND starts_with(url, '/article')
GROUP BY day, article_id
