SELECT (row_number() OVER (ORDER BY duration_ms DESC, log_id))::INT AS slow_rank, log_id, timezone('UTC', ts) AS ts,
    service, duration_ms, message
FROM log_lines
WHERE service IN ('holidays', 'business-days', 'timezone') AND isfinite(duration_ms) AND duration_ms > 1000
QUALIFY slow_rank <= 100
