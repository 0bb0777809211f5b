SELECT calendar_id, pk, region_code, count(*) AS holiday_count, min(holiday_date) AS first_date,
    max(holiday_date) AS last_date,
    string_agg(holiday_date || '=' || holiday_name, ';' ORDER BY holiday_date, holiday_name) AS holidays
FROM (
    SELECT *, unnest(if(list_contains(regions, 'ALL'), ['ALL'], list_distinct(regions))) AS region_code
    FROM holiday_store WHERE holiday_date IS NOT NULL AND holiday_name IS NOT NULL
)
GROUP BY ALL
