SELECT user_id, date_trunc('month', usage_day)::DATE AS month_start, count(*) AS calls,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes, count(DISTINCT usage_day)::INT AS active_days
FROM ({{calls}}) GROUP BY ALL
