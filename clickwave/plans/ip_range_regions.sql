WITH region_dim AS (
  SELECT CAST(trunc(code) AS INTEGER) AS code, arg_max(name, row_no) AS region
  FROM region_sheet WHERE code IS NOT NULL GROUP BY 1
)
SELECT r.seq, r.ip_start, r.ip_end, r.region_code, d.region
FROM ip_ranges r LEFT JOIN region_dim d ON r.region_code = d.code
