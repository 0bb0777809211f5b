SELECT endpoint, n AS samples, times[1] AS min_ms, times[n] AS max_ms, avg_ms,
    times[n * 50 // 100 + 1] AS p50_ms, times[n * 90 // 100 + 1] AS p90_ms, times[n * 99 // 100 + 1] AS p99_ms
FROM (
    SELECT endpoint, count(*) AS n, avg(response_ms) AS avg_ms, list(response_ms ORDER BY response_ms) AS times
    FROM ({{calls}}) WHERE response_ms IS NOT NULL GROUP BY ALL
)
