WITH scoped AS (
    SELECT *, unnest(if(country = 'AU', ['*', 'NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT'], ['*'])) AS region_scope
    FROM holiday_store WHERE pk = 'COUNTRY#' || country || '#' || year(holiday_date)
), holidays AS (
    SELECT DISTINCT calendar_id, country, region_scope, holiday_date AS d, true AS is_holiday FROM scoped
    WHERE region_scope = '*' OR regions IS NULL OR list_contains(regions, 'ALL') OR list_contains(regions, region_scope)
), days AS (
    SELECT *, unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT calendar_id, country, region_scope, year(holiday_date) AS y FROM scoped)
)
SELECT calendar_id, country, region_scope, date_trunc('month', d)::DATE AS month_start,
    (count(*) FILTER (isodow(d) > 5))::INT AS weekend_days,
    (count(*) FILTER (isodow(d) <= 5 AND is_holiday))::INT AS holiday_days,
    (count(*) FILTER (isodow(d) <= 5 AND is_holiday IS NULL))::INT AS working_days
FROM days LEFT JOIN holidays USING (calendar_id, country, region_scope, d)
GROUP BY ALL
