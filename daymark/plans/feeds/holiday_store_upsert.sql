WITH winners AS (
    SELECT * FROM ({{usable_feed_records}})
    WHERE year(holiday_date) IN (2024, 2025)
    QUALIFY row_number() OVER (PARTITION BY calendar_id, pk, sk ORDER BY published_at DESC, record_id DESC) = 1
)
SELECT calendar_id, pk, sk, w.holiday_date, w.holiday_name, w.holiday_type, w.country, w.is_fixed,
    CASE WHEN s.sk IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome, record_id
FROM winners w LEFT JOIN holiday_store s USING (calendar_id, pk, sk)
UNION ALL
SELECT calendar_id, pk, sk, holiday_date, holiday_name, holiday_type, country, is_fixed, 'kept', NULL
FROM holiday_store ANTI JOIN winners USING (calendar_id, pk, sk)
