SELECT browser, count(*) AS clicks FROM {clean_click_log} GROUP BY 1
