WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(year_text, '[+-]?\d+') THEN try_cast(year_text AS INT) END AS year_no,
        CASE WHEN regexp_full_match(month_text, '[+-]?\d+') THEN try_cast(month_text AS INT) END AS month_no,
        CASE WHEN coalesce(country, '') = '' OR coalesce(year_text, '') = '' THEN 'missing_field'
            WHEN upper(country) NOT IN ('AU', 'UK', 'GB', 'DE', 'US', 'CA', 'NZ', 'FR', 'IT', 'ES') THEN 'bad_country'
            WHEN coalesce(year_no, 0) NOT BETWEEN 2015 AND 2035 THEN 'bad_year'
            WHEN month_text <> '' AND coalesce(month_no, 0) NOT BETWEEN 1 AND 12 THEN 'bad_month'
            WHEN holiday_type NOT IN ('', 'public', 'bank', 'observance') THEN 'bad_type'
            WHEN upper(country) = 'AU' AND upper(region_code) NOT IN ('', 'NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')
                THEN 'bad_region'
        END AS error_code
    FROM api_requests WHERE request_kind = 'holidays'
)
SELECT request_id, error_code, replace(upper(country), 'GB', 'UK') AS country, year_no, month_no,
    nullif(holiday_type, '') AS holiday_type, upper(nullif(region_code, '')) AS region_code
FROM parsed WHERE error_code IS NULL
UNION ALL BY NAME
SELECT request_id, error_code FROM parsed WHERE error_code IS NOT NULL
