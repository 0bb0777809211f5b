WITH records AS (
    SELECT run_type AS signal, calendar_id AS id, start_time AS instant, 720 * 60 AS minutes
    FROM etl_runs WHERE run_type = 'government_fetch'
    UNION ALL
    SELECT metric_name, resource_id, ts,
        CASE metric_name WHEN 'SuccessPercent' THEN 10 WHEN 'HolidayDataQualityScore' THEN 60 ELSE 24 * 60 END
    FROM metric_points WHERE metric_name IN ('SuccessPercent', 'HolidayDataQualityScore', 'completeness')
), sightings AS (
    SELECT DISTINCT signal, unnest([id::VARCHAR, 'ALL']) AS source, timezone('UTC', instant) AS last_seen, minutes
    FROM records WHERE timezone('UTC', instant) <= TIMESTAMP '2025-07-02'
)
SELECT signal, source, last_seen, last_seen + to_minutes(minutes) AS alarm_at,
    lead(last_seen) OVER (PARTITION BY signal, source ORDER BY last_seen) AS cleared_at
FROM sightings
QUALIFY coalesce(cleared_at, TIMESTAMP '2025-07-02') > alarm_at
