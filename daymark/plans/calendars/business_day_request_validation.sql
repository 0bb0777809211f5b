WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d-\d\d') AND start_text >= '0001'
            THEN try_cast(start_text AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(days_text, '[+-]?\d+') THEN try_cast(days_text AS INT) END AS days,
        CASE WHEN coalesce(start_text, '') = '' OR coalesce(days_text, '') = '' OR coalesce(country, '') = ''
                OR regexp_full_match(days_text, '[+-]?0+') THEN 'missing_field'
            WHEN start_date IS NULL THEN 'bad_date'
            WHEN days IS NULL OR days NOT BETWEEN -365 AND 365 THEN 'bad_days'
            WHEN upper(country) NOT IN ('AU', 'UK', 'GB', 'DE', 'US', 'CA', 'NZ', 'FR', 'IT', 'ES') THEN 'bad_country'
        END AS error_code
    FROM api_requests WHERE request_kind = 'add_days'
)
SELECT request_id, error_code, start_date, days, replace(upper(country), 'GB', 'UK') AS country,
    upper(nullif(region_code, '')) AS region_code, coalesce(include_weekends, false) AS include_weekends
FROM parsed WHERE error_code IS NULL
UNION ALL BY NAME
SELECT request_id, error_code FROM parsed WHERE error_code IS NOT NULL
