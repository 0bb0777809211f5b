WITH parameters AS (
    SELECT request_id, unnest(['country', 'year_text', 'month_text', 'days_text', 'lat', 'lng']) AS parameter_name,
        unnest([country, year_text, month_text, days_text, lat, lng]) AS raw
    FROM api_requests
)
SELECT request_id, parameter_name,
    CASE WHEN raw IN ('true', 'false') THEN 'boolean'
        WHEN regexp_full_match(raw, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(raw AS DOUBLE)) THEN 'number'
        ELSE 'string' END AS value_kind,
    CASE value_kind WHEN 'boolean' THEN raw = 'true' END AS bool_value,
    CASE value_kind WHEN 'number' THEN try_cast(raw AS DOUBLE) END AS number_value,
    CASE value_kind WHEN 'string' THEN raw END AS string_value
FROM parameters WHERE raw IS NOT NULL
