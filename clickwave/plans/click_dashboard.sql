WITH clean AS (SELECT * FROM {clean_click_log}),
dashboard AS (
  SELECT 'totalClickCount' AS metric, '' AS field, count(*) AS clicks FROM clean
  UNION ALL SELECT 'terminalType', CAST(terminal_type AS VARCHAR), count(*) FROM clean GROUP BY 2
  UNION ALL SELECT 'operationSystemType', browser, count(*) FROM clean GROUP BY 2
  UNION ALL SELECT 'cityCount', region, count(*) FROM clean GROUP BY 2
  UNION ALL SELECT 'clickByDateCount', day, count(*) FROM clean GROUP BY 2
)
SELECT metric, field, clicks FROM dashboard WHERE clicks > 0
