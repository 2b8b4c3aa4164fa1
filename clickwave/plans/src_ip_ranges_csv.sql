SELECT seq, ip_start, ip_end, region_code, lo, hi,
  coalesce(lo <= hi, false) AS valid
FROM (SELECT *, CASE WHEN regexp_full_match(ip_start, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip_start, '.'), lambda x: CAST(x AS INTEGER))) <= 255 THEN CAST(string_split(ip_start, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip_start, '.')[2] AS BIGINT) * 65536 + CAST(string_split(ip_start, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip_start, '.')[4] AS BIGINT) END AS lo, CASE WHEN regexp_full_match(ip_end, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip_end, '.'), lambda x: CAST(x AS INTEGER))) <= 255 THEN CAST(string_split(ip_end, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip_end, '.')[2] AS BIGINT) * 65536 + CAST(string_split(ip_end, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip_end, '.')[4] AS BIGINT) END AS hi FROM ip_ranges)
