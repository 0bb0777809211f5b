WITH keyed AS (
    SELECT calendar_id, 'COUNTRY#AU#' || holiday_year AS pk,
        'HOLIDAY#' || holiday_date || '#' || replace(holiday_name, ' ', '_') AS sk,
        holiday_date, holiday_name, holiday_year, region_code, data_source
    FROM ({{government_winners}})
    WHERE holiday_year IN (2025, 2026)
)
SELECT keyed.*, if(s.sk IS NULL, 'inserted', 'replaced') AS outcome
FROM keyed LEFT JOIN holiday_store s USING (calendar_id, pk, sk)
