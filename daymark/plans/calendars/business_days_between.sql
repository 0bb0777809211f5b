WITH checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d-\d\d') AND start_text >= '0001'
            THEN try_cast(start_text AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(end_text, '\d{4}-\d\d-\d\d') AND end_text >= '0001'
            THEN try_cast(end_text AS DATE) END AS end_date,
        CASE WHEN coalesce(start_text, '') = '' OR coalesce(end_text, '') = '' OR coalesce(country, '') = ''
                THEN 'missing_field'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
            WHEN end_date < start_date THEN 'end_before_start'
            WHEN upper(country) NOT IN ('AU', 'UK', 'GB', 'DE', 'US', 'CA', 'NZ', 'FR', 'IT', 'ES') THEN 'bad_country'
        END AS error_code
    FROM api_requests WHERE request_kind = 'days_between'
), asked AS (
    SELECT * REPLACE (replace(upper(country), 'GB', 'UK') AS country, upper(nullif(region_code, '')) AS region_code)
    FROM checked WHERE error_code IS NULL
), holidays AS ({{holidays_of_requests}}),
answers AS (
    SELECT request_id, (end_date - start_date + 1)::INT AS total_days,
        if(include_weekends, 0,
            len([d FOR d IN generate_series(start_date, end_date, INTERVAL 1 DAY) IF isodow(d) > 5]))::INT AS weekend_days,
        (SELECT count(*) FROM holidays h WHERE h.request_id = asked.request_id AND d BETWEEN start_date AND end_date
            AND (include_weekends OR isodow(d) <= 5))::INT AS holiday_days
    FROM asked
)
SELECT request_id, error_code, total_days, weekend_days, holiday_days,
    total_days - weekend_days - holiday_days AS business_days
FROM checked LEFT JOIN answers USING (request_id)
