SELECT CAST(trunc(code) AS INTEGER) AS code, arg_max(name, row_no) AS region
FROM region_sheet WHERE code IS NOT NULL GROUP BY 1
