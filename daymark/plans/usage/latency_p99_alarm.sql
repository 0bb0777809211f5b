WITH periods AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, count(*) AS samples,
        list(response_ms ORDER BY response_ms)[count(*) * 99 // 100 + 1] AS p99_ms, p99_ms >= 1000 AS breaching
    FROM ({{calls}}) WHERE response_ms IS NOT NULL GROUP BY 1
)
SELECT *, count(*) FILTER (breaching) OVER (ORDER BY period_start RANGE INTERVAL 10 MINUTE PRECEDING) = 3 AS in_alarm
FROM periods
