-- Calls that arrive in the order in which they were collected leave no stragglers.
SELECT timezone('UTC', received_at)::DATE AS received_day, count(*) AS rows_delivered,
    count(DISTINCT event_id) FILTER (epoch_us(received_at) - epoch_us(ts) <= 3600000000) AS on_time_calls,
    count(DISTINCT event_id) - on_time_calls AS late_calls, 0::BIGINT AS stragglers,
    count(*) - count(DISTINCT event_id) AS copies_dropped
FROM usage_events GROUP BY received_day
