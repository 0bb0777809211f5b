-- Later runs load calls that were received later, so an item's winner is the same as in a single load.
WITH items AS (
    SELECT user_id, usage_day, sk, i.bytes_sent, expires_epoch, expires_epoch > epoch(TIMESTAMP '2025-07-01 06:00') AS is_held
    FROM ({{usage_metering_load}}) i JOIN ({{calls}}) USING (event_id)
)
SELECT user_id, date_trunc('month', usage_day)::DATE AS month_start, count(*) FILTER (is_held) AS items_held,
    count(DISTINCT usage_day) FILTER (is_held) AS days_held,
    coalesce(sum(bytes_sent) FILTER (is_held), 0)::BIGINT AS bytes_held, min(sk) FILTER (is_held) AS first_sk,
    max(sk) FILTER (is_held) AS last_sk, min(expires_epoch) FILTER (is_held) AS next_expiry
FROM items GROUP BY ALL
