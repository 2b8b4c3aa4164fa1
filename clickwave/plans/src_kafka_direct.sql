SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM log_messages WHERE topic IN ('weblog.main', 'weblog.mobile', 'notes')
