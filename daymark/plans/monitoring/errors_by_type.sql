WITH errors AS (
    SELECT try_cast(message AS JSON) AS line FROM log_lines
    WHERE service IN ('holidays', 'business-days', 'timezone') AND contains(message, 'ERROR')
), counts AS (
    SELECT CASE WHEN json_type(line, '$.error.name') = 'VARCHAR' THEN line ->> '$.error.name' END AS error_name,
        count(*) AS line_count
    FROM errors GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY line_count DESC, error_name NULLS LAST))::INT AS error_rank FROM counts
