WITH asked AS (
    SELECT v.*, calendar_id, 'COUNTRY#' || v.country || '#' || year_no AS pk
    FROM ({{holiday_request_validation}}) v JOIN api_requests USING (request_id)
    WHERE error_code IS NULL
), matches AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sk) AS place,
        count(*) OVER (PARTITION BY request_id) AS found, holiday_date, holiday_name, s.holiday_type
    FROM asked a JOIN holiday_store s USING (calendar_id, pk)
    WHERE (a.month_no IS NULL OR starts_with(sk, printf('HOLIDAY#%d-%02d', year_no, a.month_no)))
        AND (a.holiday_type IS NULL OR a.holiday_type = s.holiday_type)
        AND (region_code IS NULL OR regions IS NULL OR list_contains(regions, 'ALL') OR list_contains(regions, region_code))
)
SELECT request_id, coalesce(place, 0)::INT AS seq_no, coalesce(found, 0) AS match_count, holiday_date, holiday_name,
    matches.holiday_type, isodow(holiday_date) > 5 AS is_weekend
FROM asked LEFT JOIN matches USING (request_id)
