SELECT coalesce(tier, 'free') AS tier, usage_day, count(*) AS api_calls,
    coalesce(sum(bytes_sent), 0)::BIGINT AS data_transfer,
    count(DISTINCT endpoint) AS unique_endpoints, count(DISTINCT user_id) AS unique_users
FROM ({{calls}}) GROUP BY ALL
