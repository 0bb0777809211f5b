WITH items AS (
    SELECT *, holiday_name IN ('Christmas Day', 'New Year''s Day', 'Australia Day', 'Good Friday', 'Anzac Day') AS is_national
    FROM holiday_store
), counts AS (
    SELECT calendar_id, count(*) AS n,
        count(*) FILTER (holiday_date IS NOT NULL AND holiday_name <> '' AND country <> '' AND holiday_type <> ''
            AND regions IS NOT NULL) AS c,
        if(bool_or(is_national), count(*) FILTER (is_national), 1) AS m,
        if(bool_or(is_national), count(*) FILTER (is_national AND list_contains(regions, 'ALL')), 1) AS a
    FROM items GROUP BY calendar_id
)
SELECT calendar_id, n AS total_records, 100 * c / n AS completeness, 100 * a / m AS consolidation,
    (60 * c * m + 40 * a * n) / (n * m) AS quality_score,
    if(60 * c * m + 40 * a * n >= 95 * n * m, 'APPROVE', 'REVIEW') AS recommendation
FROM counts
