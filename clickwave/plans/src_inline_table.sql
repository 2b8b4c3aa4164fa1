SELECT DISTINCT name, true AS flag FROM blocked_names
