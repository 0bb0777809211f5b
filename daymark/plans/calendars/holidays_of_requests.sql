-- The distinct holiday dates that count for each of the "asked" requests.
SELECT DISTINCT request_id, holiday_date AS d
FROM asked a JOIN holiday_store s
    ON s.calendar_id = a.calendar_id AND s.pk = 'COUNTRY#' || a.country || '#' || year(holiday_date)
WHERE region_code IS NULL OR regions IS NULL OR list_contains(regions, 'ALL') OR list_contains(regions, region_code)
