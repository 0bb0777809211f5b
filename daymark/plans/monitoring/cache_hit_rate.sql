WITH periods AS (
    SELECT resource_id, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start,
        sum(if(metric_name = 'ItemCacheHits', metric_value, 0)) AS hits,
        sum(if(metric_name = 'ItemCacheMisses', metric_value, 0)) AS misses,
        100 * hits / nullif(hits + misses, 0) AS hit_rate, coalesce(hit_rate < 80, false) AS breaching
    FROM ({{metric_samples}}) WHERE metric_name IN ('ItemCacheHits', 'ItemCacheMisses') GROUP BY 1, 2
)
SELECT *, count(*) FILTER (breaching)
    OVER (PARTITION BY resource_id ORDER BY period_start RANGE INTERVAL 10 MINUTE PRECEDING) = 3 AS in_alarm
FROM periods
