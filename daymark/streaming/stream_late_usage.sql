SELECT date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (received_at <= ts + INTERVAL 1 HOUR) AS on_time_calls,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR AND received_at < ts + INTERVAL 90 DAY) AS late_calls,
    count(*) FILTER (received_at >= ts + INTERVAL 90 DAY) AS expired_calls,
    floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000)::BIGINT AS max_delay_ms
FROM ({{calls}}) GROUP BY ALL
