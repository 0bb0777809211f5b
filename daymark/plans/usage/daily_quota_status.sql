WITH days AS (
    SELECT user_id, usage_day, last(enforced_tier ORDER BY ts, event_id) AS tier, count(*) AS daily_used
    FROM ({{calls}}) GROUP BY user_id, usage_day
), limits (tier, daily_limit, monthly_limit) AS (VALUES
    ('free', 1000::BIGINT, 10000::BIGINT), ('starter', 10000, 200000), ('growth', 50000, 1000000), ('enterprise', -1, -1)
)
SELECT user_id, usage_day, tier, daily_used,
    (sum(daily_used) OVER (PARTITION BY user_id, date_trunc('month', usage_day) ORDER BY usage_day))::BIGINT AS monthly_used,
    daily_limit, monthly_limit, tier = 'enterprise' OR daily_used < daily_limit AND monthly_used < monthly_limit AS allowed
FROM days JOIN limits USING (tier)
