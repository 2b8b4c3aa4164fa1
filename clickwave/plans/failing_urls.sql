SELECT url, count(*) AS requests,
  count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
  max(strptime(string_split(line, ',')[2], '%Y-%m-%d %H:%M:%S')) FILTER (status_code BETWEEN 400 AND 599) AS last_error_at
FROM {parse_access_log}
WHERE reject_reason IS NULL
GROUP BY url HAVING client_errors + server_errors > 0
