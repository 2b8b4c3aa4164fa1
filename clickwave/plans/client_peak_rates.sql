WITH requests AS (
  SELECT DISTINCT topic, "partition", "offset", ip, strptime(string_split(line, ',')[2], '%Y-%m-%d %H:%M:%S') AS asked_at
  FROM {parse_access_log} WHERE reject_reason IS NULL
),
spans AS (
  SELECT ip, asked_at, count(*) OVER (PARTITION BY ip ORDER BY asked_at RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS n FROM requests
)
SELECT ip, count(*) AS requests, max(n) AS peak_requests, arg_min(asked_at, (-n, asked_at)) AS peak_started_at FROM spans GROUP BY ip
