SELECT topic, "partition", "offset", line, reject_reason FROM {parse_access_log} WHERE reject_reason IS NOT NULL
