WITH samples AS (
    SELECT calendar_id AS resource_id, 'FetchFailures' AS metric_name, start_time AS ts, 1 AS metric_value
    FROM etl_runs WHERE run_type = 'government_fetch' AND run_status = 'failed'
    UNION ALL
    SELECT calendar_id, 'FetchSeconds', start_time, (epoch_us(end_time) - epoch_us(start_time)) / 1000000
    FROM etl_runs WHERE run_type = 'government_fetch' AND end_time >= start_time
), rules (metric_name, statistic, minutes, comparison, threshold, needed) AS (VALUES
    ('FetchFailures', 'sum', 5, '>=', 1, 1), ('FetchSeconds', 'mean', 5, '>=', 840, 1)
)
FROM ({{alarm_episodes}})
