WITH checked AS ({{business_day_request_validation}}),
asked AS (SELECT c.*, calendar_id FROM checked c JOIN api_requests USING (request_id) WHERE error_code IS NULL),
holidays AS ({{holidays_of_requests}}),
steps AS (
    SELECT *, unnest(range(1, 2 * (abs(days) + coalesce(known, 0)) + 4))::INT AS step
    FROM asked LEFT JOIN (SELECT request_id, count(*) AS known FROM holidays GROUP BY ALL) USING (request_id)
), walks AS (
    SELECT request_id, step, d,
        CASE WHEN isodow(d) > 5 AND NOT include_weekends THEN 'weekend' WHEN h.d IS NOT NULL THEN 'holiday'
            ELSE 'business' END AS kind
    FROM (SELECT *, start_date + step * sign(days) AS d FROM steps) LEFT JOIN holidays h USING (request_id, d)
    QUALIFY count(*) FILTER (kind = 'business')
        OVER (PARTITION BY request_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < abs(days)
), answers AS (
    SELECT request_id, arg_max(d, step) AS end_date, max(step) AS total_days,
        (count(*) FILTER (kind = 'weekend'))::INT AS weekend_days,
        coalesce(string_agg(d::VARCHAR, ',' ORDER BY step) FILTER (kind = 'holiday'), '') AS holidays
    FROM walks GROUP BY request_id
)
SELECT request_id, error_code, answers.* EXCLUDE (request_id) FROM checked LEFT JOIN answers USING (request_id)
