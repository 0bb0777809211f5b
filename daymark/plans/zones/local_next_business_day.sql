WITH asked AS (
    SELECT request_id, calendar_id, local_time[:10]::DATE AS local_date,
        if(upper(country) = 'GB', 'UK', upper(country)) AS country, upper(nullif(region_code, '')) AS region_code
    FROM ({{local_time_at_point}}) JOIN api_requests USING (request_id)
    WHERE local_time IS NOT NULL AND country <> ''
), holidays AS (SELECT request_id, list(d) AS dates FROM ({{holidays_of_requests}}) GROUP BY ALL),
days AS (
    SELECT request_id, local_date, coalesce(dates, []) AS closed,
        local_date + unnest(range(2 * coalesce(len(dates), 0) + 5))::INT AS d
    FROM asked LEFT JOIN holidays USING (request_id)
)
SELECT request_id, local_date, min(d) = local_date AS is_business_day, min(d) FILTER (d > local_date) AS next_business_day
FROM days WHERE isodow(d) <= 5 AND NOT list_contains(closed, d)
GROUP BY request_id, local_date
