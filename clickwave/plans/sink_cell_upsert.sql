SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, put_id DESC) AS rk
  FROM cell_puts
) WHERE rk = 1
