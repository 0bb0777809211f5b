SELECT metric_name, time_bucket(to_seconds(period_seconds), ts) AS period_start, period_seconds, count(*) AS samples,
    sum(metric_value) AS sum_value, min(metric_value) AS min_value, max(metric_value) AS max_value,
    avg(metric_value) AS avg_value
FROM (
    SELECT *, CASE WHEN metric_name = 'completeness' THEN 86400
        WHEN metric_name IN ('RecordsExtracted', 'DuplicatesPrevented', 'HolidayDataQualityScore') THEN 3600
        ELSE 300 END AS period_seconds
    FROM ({{metric_samples}})
)
GROUP BY ALL
