-- The episodes that the "rules" find in the "samples", by looking at every single period.
WITH filled AS (
    SELECT resource_id, metric_name, floor(epoch_us(ts) / (minutes * 60000000::BIGINT))::BIGINT AS period,
        if(statistic = 'sum', sum(metric_value), avg(metric_value)) AS measured
    FROM samples JOIN rules USING (metric_name) GROUP BY resource_id, metric_name, period, statistic
), axis AS (
    SELECT resource_id, metric_name, unnest(generate_series(min(period), max(period))) AS period
    FROM filled GROUP BY resource_id, metric_name
), breaching AS (
    SELECT *, period - row_number() OVER (PARTITION BY resource_id, metric_name ORDER BY period) AS episode
    FROM axis LEFT JOIN filled USING (resource_id, metric_name, period) JOIN rules USING (metric_name)
    WHERE if(comparison = '>=', measured >= threshold, measured IS NULL OR measured < threshold)
)
SELECT resource_id, metric_name,
    make_timestamp(min(period) * minutes * 60000000) AS breach_start,
    make_timestamp((min(period) + needed) * minutes * 60000000) AS alarm_at,
    make_timestamp((max(period) + 1) * minutes * 60000000) AS breach_end,
    count(*) AS periods, count(*) - count(measured) AS empty_periods
FROM breaching GROUP BY resource_id, metric_name, episode, minutes, needed HAVING count(*) >= needed
