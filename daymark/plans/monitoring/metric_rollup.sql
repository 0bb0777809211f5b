SELECT resource_id, metric_name, period_seconds, time_bucket(to_seconds(period_seconds), ts) AS period_start,
    count(*) AS samples, sum(metric_value) AS sum_value, min(metric_value) AS min_value,
    max(metric_value) AS max_value, avg(metric_value) AS avg_value
FROM (SELECT *, unnest([300, 3600, 86400]) AS period_seconds FROM ({{metric_samples}}))
GROUP BY ALL
