WITH years (y) AS (VALUES (2024), (2025), (2026), (2027)),
calendars AS (
    SELECT calendar_id FROM holiday_store UNION SELECT calendar_id FROM holiday_feed
    UNION SELECT calendar_id FROM holiday_rules UNION SELECT calendar_id FROM source_files
    UNION SELECT calendar_id FROM zone_feed UNION SELECT calendar_id FROM api_requests
    UNION SELECT calendar_id FROM etl_runs
), generated AS (
    SELECT calendar_id, h.* EXCLUDE (country)
    FROM calendars, ({{statutory_holidays}}) h
)
SELECT *, 'inserted' AS outcome FROM generated ANTI JOIN holiday_store USING (calendar_id, pk)
