WITH sides AS (
    SELECT endpoint, from_cache, count(*) AS n, avg(response_ms) AS mean,
        list(response_ms ORDER BY response_ms)[count(*) * 99 // 100 + 1] AS p99
    FROM ({{calls}}) WHERE response_ms IS NOT NULL GROUP BY endpoint, from_cache
)
SELECT endpoint, coalesce(d.n, 0) AS direct_calls, coalesce(c.n, 0) AS cached_calls, d.mean AS direct_avg,
    c.mean AS cached_avg, d.p99 AS direct_p99, c.p99 AS cached_p99,
    100 * (1 - c.mean / nullif(d.mean, 0)) AS avg_reduction, 100 * (1 - c.p99 / nullif(d.p99, 0)) AS p99_reduction
FROM (FROM sides WHERE NOT from_cache) d FULL JOIN (FROM sides WHERE from_cache) c USING (endpoint)
