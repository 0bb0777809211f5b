WITH counts AS (
    SELECT nullif(regexp_extract(message, '"country":"([^"]+)"', 1), '') AS country, count(*) AS line_count
    FROM log_lines WHERE service IN ('holidays', 'business-days') GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY line_count DESC, country NULLS LAST))::INT AS country_rank FROM counts
