-- The samples with a finite value, with their time in UTC.
SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM metric_points WHERE isfinite(metric_value)
