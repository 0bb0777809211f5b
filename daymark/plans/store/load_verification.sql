WITH items AS (
    SELECT *, pk IN ('COUNTRY#AU#2024', 'COUNTRY#AU#2025', 'COUNTRY#AU#2026', 'COUNTRY#AU#2027') AS loaded,
        coalesce(list_contains(regions, 'ALL'), false) AS nationwide
    FROM holiday_store
)
SELECT calendar_id, count(*) FILTER (loaded) AS total_records,
    count(*) FILTER (loaded AND nationwide) AS national_holidays,
    count(*) FILTER (loaded AND NOT nationwide) AS state_holidays,
    coalesce(list_aggregate(list_sort(list(DISTINCT holiday_year) FILTER (loaded)), 'string_agg', ','), '') AS years_covered,
    coalesce(list_aggregate(list_sort(list_distinct(flatten(
        list(coalesce(regions, [])) FILTER (loaded AND NOT nationwide)))), 'string_agg', ','), '') AS states_covered,
    if(national_holidays > 0, 100, 0) AS consolidation_rate
FROM items GROUP BY calendar_id
