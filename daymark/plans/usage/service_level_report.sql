SELECT endpoint, usage_day, count(*) AS calls, 100 * count(*) FILTER (status_code < 500) / count(*) AS availability,
    2000 * count(*) FILTER (status_code >= 500) <= count(*) AS availability_met,
    list(response_ms ORDER BY response_ms NULLS LAST)[count(response_ms) * 99 // 100 + 1] AS p99_ms,
    CASE endpoint WHEN '/holidays' THEN 50 WHEN '/business-days' THEN 100 WHEN '/timezones' THEN 30 END AS target_ms,
    p99_ms < target_ms AS latency_met
FROM ({{calls}}) GROUP BY endpoint, usage_day
