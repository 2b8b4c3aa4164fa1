SELECT topic, "partition", "offset", decode(value) AS value FROM log_messages
