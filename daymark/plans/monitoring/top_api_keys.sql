WITH counts AS (
    SELECT regexp_extract(message, '"x-api-key":"([^"]+)"', 1) AS api_key, count(*) AS line_count FROM log_lines GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY line_count DESC, api_key))::INT AS key_rank, *
FROM counts WHERE api_key <> '' QUALIFY key_rank <= 10
