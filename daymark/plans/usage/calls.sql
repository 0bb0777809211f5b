-- Each call once, with its times in UTC and the tier whose limits apply to it.
SELECT *, ts::DATE AS usage_day, if(tier IN ('starter', 'growth', 'enterprise'), tier, 'free') AS enforced_tier
FROM (
    SELECT DISTINCT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at) FROM usage_events
)
