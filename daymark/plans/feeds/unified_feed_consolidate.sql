WITH grouped AS (
    SELECT calendar_id, holiday_date, holiday_name, count(*) AS feed_rows,
        count(DISTINCT nullif(region_code, 'ALL'))::INT AS state_count,
        string_agg(DISTINCT region_code, ',' ORDER BY region_code) AS listed
    FROM ({{unified_feed_extract}}) GROUP BY ALL
)
SELECT calendar_id, holiday_date, holiday_name,
    if(state_count >= 6 AND holiday_name IN ('New Year''s Day', 'Australia Day', 'Good Friday', 'Easter Saturday',
        'Easter Monday', 'Anzac Day', 'Queen''s Birthday', 'Christmas Day', 'Boxing Day'), 'ALL', listed) AS regions,
    state_count, feed_rows, dayname(holiday_date) AS day_of_week, isodow(holiday_date) > 5 AS is_weekend
FROM grouped
