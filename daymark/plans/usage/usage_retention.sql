SELECT usage_day, count(*) FILTER (kept) AS kept_calls, count(*) FILTER (NOT kept) AS expired_calls,
    min(ts) FILTER (kept) AS oldest_kept
FROM (SELECT *, ts + INTERVAL 90 DAY > TIMESTAMP '2025-07-01 06:00:00' AS kept FROM ({{calls}}))
GROUP BY ALL
