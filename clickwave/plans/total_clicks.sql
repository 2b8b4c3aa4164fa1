SELECT 'totalClickCount' AS metric, count(*) AS clicks FROM {clean_click_log}
