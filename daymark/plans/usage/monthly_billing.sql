WITH months AS (
    SELECT user_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS calls,
        last(if(tier IN ('starter', 'growth', 'scale', 'enterprise'), tier, 'free') ORDER BY ts, event_id) AS tier
    FROM ({{calls}}) GROUP BY ALL
), prices (tier, base_fee, included_calls, price) AS (
    VALUES ('free', 0, 1000, 0), ('starter', 29, 50000, 0.001), ('growth', 149, 500000, 0.0005),
        ('scale', 499, 2000000, 0.0002)
)
SELECT user_id, month_start, tier, calls, included_calls::BIGINT AS included_calls,
    if(calls < included_calls, 0, calls - included_calls) AS overage_calls, base_fee::DOUBLE AS base_fee,
    overage_calls * price::DOUBLE AS overage_fee, base_fee + overage_fee AS amount_due
FROM months LEFT JOIN prices USING (tier)
