WITH earlier AS (
    SELECT calendar_id, pk, count(*) AS items, list_distinct(list(holiday_date)) AS dates FROM holiday_store GROUP BY ALL
), later AS (
    SELECT calendar_id, pk, count(*) AS items, count(*) FILTER (regions = 'ALL') AS nationwide,
        list(DISTINCT holiday_date) AS dates
    FROM ({{statutory_calendar_load}}) GROUP BY ALL
)
SELECT calendar_id, pk[-4:]::INT AS holiday_year, coalesce(earlier.items, 0) AS items_before, later.items AS items_after,
    nationwide AS national_after, len(list_intersect(later.dates, coalesce(earlier.dates, []))) AS dates_kept,
    coalesce(len(earlier.dates), 0) - dates_kept AS dates_lost, len(later.dates) - dates_kept AS dates_gained
FROM later LEFT JOIN earlier USING (calendar_id, pk)
