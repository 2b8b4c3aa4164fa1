SELECT CAST(terminal_type AS VARCHAR) AS terminal_type, count(*) AS clicks FROM {clean_click_log} GROUP BY 1
