SELECT record_id, calendar_id, holiday_date, holiday_name, holiday_type, country,
    {{country_name}} AS country_name,
    year(holiday_date)::INT AS holiday_year,
    month(holiday_date)::INT AS month_no,
    day(holiday_date)::INT AS day_no,
    dayname(holiday_date) AS day_of_week,
    isodow(holiday_date) > 5 AS is_weekend,
    TIMESTAMP '2025-07-01' AS processed_at
FROM ({{usable_feed_records}})
WHERE year(holiday_date) IN (2024, 2025)
