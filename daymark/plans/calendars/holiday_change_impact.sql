WITH loaded AS (
    SELECT u.calendar_id, u.pk, u.holiday_date,
        CASE WHEN outcome = 'kept' THEN s.regions WHEN len(listed) > 0 THEN listed ELSE ['ALL'] END AS regions
    FROM ({{holiday_store_upsert}}) u
    LEFT JOIN holiday_store s USING (calendar_id, pk, sk) LEFT JOIN ({{usable_feed_records}}) f USING (record_id)
), asked AS (
    SELECT c.*, calendar_id, user_id, o.end_date AS old_end_date, n.end_date AS new_end_date
    FROM ({{business_day_request_validation}}) c
    JOIN api_requests USING (request_id)
    JOIN ({{business_days_add}}) o USING (request_id)
    JOIN (WITH holiday_store AS (FROM loaded) FROM ({{business_days_add}})) n USING (request_id)
    WHERE o.end_date <> n.end_date
), disputed AS (
    SELECT request_id, d
    FROM (
        FROM ({{holidays_of_requests}})
        UNION ALL FROM (WITH holiday_store AS (FROM loaded) FROM ({{holidays_of_requests}}))
    ) GROUP BY ALL HAVING count(*) = 1
)
SELECT request_id, user_id, calendar_id, old_end_date, new_end_date, (new_end_date - old_end_date)::INT AS shift_days,
    arg_min(d, abs(d - start_date)) AS cause_date
FROM asked JOIN disputed USING (request_id)
WHERE sign(d - start_date) = sign(days) AND (include_weekends OR isodow(d) <= 5)
GROUP BY ALL
