WITH samples AS ({{metric_samples}}),
rules (metric_name, statistic, minutes, comparison, threshold, needed) AS (VALUES
    ('5XXError', 'sum', 5, '>=', 10, 2), ('Errors', 'sum', 5, '>=', 5, 2), ('ETLErrors', 'sum', 5, '>=', 5, 2),
    ('Throttles', 'sum', 5, '>=', 1, 1), ('DuplicatesPrevented', 'sum', 60, '>=', 100, 1),
    ('SuccessPercent', 'mean', 5, '<', 90, 2), ('HolidayDataQualityScore', 'mean', 60, '<', 95, 1),
    ('completeness', 'mean', 1440, '<', 95, 1)
)
FROM ({{alarm_episodes}})
