WITH region_dim AS (
  SELECT CAST(trunc(code) AS INTEGER) AS code, arg_max(name, row_no) AS region
  FROM region_sheet WHERE code IS NOT NULL GROUP BY 1
),
typed_ranges AS (
  SELECT seq, region_code, CASE WHEN regexp_full_match(ip_start, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip_start, '.'), lambda x: CAST(x AS INTEGER))) <= 255 THEN CAST(string_split(ip_start, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip_start, '.')[2] AS BIGINT) * 65536 + CAST(string_split(ip_start, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip_start, '.')[4] AS BIGINT) END AS lo, CASE WHEN regexp_full_match(ip_end, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip_end, '.'), lambda x: CAST(x AS INTEGER))) <= 255 THEN CAST(string_split(ip_end, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip_end, '.')[2] AS BIGINT) * 65536 + CAST(string_split(ip_end, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip_end, '.')[4] AS BIGINT) END AS hi FROM ip_ranges
),
usable AS (
  SELECT t.seq, t.lo, t.hi, d.region
  FROM typed_ranges t LEFT JOIN region_dim d ON t.region_code = d.code
  WHERE t.lo IS NOT NULL AND t.hi IS NOT NULL AND t.lo <= t.hi
),
cuts AS (SELECT lo AS c FROM usable UNION SELECT hi + 1 AS c FROM usable),
segments AS (
  SELECT c AS s_lo, lead(c) OVER (ORDER BY c) - 1 AS s_hi FROM cuts
),
covering AS (
  SELECT s.s_lo, s.s_hi, u.seq, u.region,
    row_number() OVER (PARTITION BY s.s_lo ORDER BY u.hi - u.lo DESC, u.seq DESC) AS rk
  FROM segments s JOIN usable u ON u.lo <= s.s_lo AND u.hi >= s.s_hi
  WHERE s.s_hi IS NOT NULL
),
winners AS (SELECT s_lo, s_hi, seq, region FROM covering WHERE rk = 1),
breaks AS (
  SELECT *, CASE WHEN lag(seq) OVER (ORDER BY s_lo) = seq AND lag(s_hi) OVER (ORDER BY s_lo) = s_lo - 1
                 THEN 0 ELSE 1 END AS brk
  FROM winners
),
grouped AS (SELECT *, sum(brk) OVER (ORDER BY s_lo ROWS UNBOUNDED PRECEDING) AS grp FROM breaks),
range_index AS (
  SELECT min(s_lo) AS lo, max(s_hi) AS hi, any_value(seq) AS seq, any_value(region) AS region
  FROM grouped GROUP BY grp
)
SELECT lo, hi, seq, region FROM range_index
