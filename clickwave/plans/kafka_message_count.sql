SELECT to_timestamp(floor(epoch_us("timestamp") / 5000000) * 5) AS batch_start, count(*) AS records
FROM log_messages GROUP BY 1
