SELECT coalesce(reject_reason, CASE WHEN url = '/' OR starts_with(url, '/article') OR starts_with(url, '/about') OR starts_with(url, '/stat') THEN 'kept' ELSE 'untracked' END) AS outcome,
  count(*) AS records
FROM {parse_access_log} GROUP BY 1
