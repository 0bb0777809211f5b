WITH spans AS (
    SELECT event_id, user_id, enforced_tier AS tier, ts - to_milliseconds(response_ms) AS began, ts AS ended
    FROM ({{calls}}) WHERE response_ms > 0
), loads AS (
    SELECT a.event_id, a.user_id, a.tier, a.began::DATE AS usage_day, count(*) AS running
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND a.tier = b.tier AND b.began <= a.began AND a.began < b.ended
    GROUP BY ALL
), limits (tier, concurrent_limit) AS (VALUES ('free', 5), ('starter', 20), ('growth', 50), ('enterprise', 200))
SELECT user_id, tier, usage_day, max(running) AS peak_concurrent, concurrent_limit, peak_concurrent > concurrent_limit AS exceeded
FROM loads JOIN limits USING (tier) GROUP BY user_id, tier, usage_day, concurrent_limit
