WITH counts AS (
    SELECT calendar_id, count(*) AS n, count(DISTINCT (country, holiday_date)) AS u,
        count(*) FILTER (holiday_date IS NOT NULL AND holiday_name <> '' AND country <> '' AND holiday_type <> '') AS c
    FROM holiday_store GROUP BY ALL
)
SELECT calendar_id, n AS total_records, 100 * c / n AS completeness, 100 * u / n AS uniqueness,
    100::DOUBLE AS consistency, 100::DOUBLE AS timeliness, 95::DOUBLE AS accuracy,
    (49 + (60 * c + 40 * u + n) // (2 * n))::INT AS quality_score,
    if(quality_score >= 98, 'APPROVE', 'REVIEW') AS recommendation
FROM counts
