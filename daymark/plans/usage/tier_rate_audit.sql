WITH limits (enforced_tier, rate_limit) AS (VALUES ('free', 10), ('starter', 50), ('growth', 200), ('enterprise', 1000))
SELECT user_id, enforced_tier AS tier, date_trunc('second', ts) AS second_start, count(*) AS calls, rate_limit,
    count(*) - rate_limit AS excess
FROM ({{calls}}) JOIN limits USING (enforced_tier)
GROUP BY user_id, enforced_tier, second_start, rate_limit HAVING excess > 0
