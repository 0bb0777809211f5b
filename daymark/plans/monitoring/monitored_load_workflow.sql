WITH refreshed AS ({{unified_refresh_workflow}}),
issues AS (WITH holiday_store AS ({{refreshed_items}}) FROM ({{daily_store_validation}})),
runs AS (
    SELECT calendar_id, run_type, timezone('UTC', coalesce(end_time, start_time)) AS placed_at, counters.extracted,
        counters.new_records, counters.duplicates_prevented, counters.errors
    FROM etl_runs
    UNION ALL BY NAME
    SELECT calendar_id, 'holiday_etl' AS run_type, TIMESTAMP '2025-07-01' AS placed_at, extracted, new_records,
        duplicates_prevented, sources_failed AS errors, quality_score, coalesce(issues_found, 0) AS issues, recommendation
    FROM refreshed LEFT JOIN issues USING (calendar_id)
), breaches AS (
    SELECT calendar_id, run_type, time_bucket(INTERVAL 5 MINUTE, placed_at) AS period
    FROM runs GROUP BY ALL HAVING sum(errors) >= if(run_type = 'government_fetch', 3, 5)
), alarms AS (
    SELECT DISTINCT calendar_id, run_type, date_trunc('hour', period) AS hour_start, true AS raised
    FROM breaches SEMI JOIN (SELECT * REPLACE (period + INTERVAL 5 MINUTE AS period) FROM breaches)
        USING (calendar_id, run_type, period)
)
SELECT calendar_id, run_type, hour_start, count(*) AS runs,
    coalesce(sum(COLUMNS(['extracted', 'new_records', 'duplicates_prevented', 'errors'])), 0)::BIGINT,
    coalesce(sum(duplicates_prevented), 0) >= 100 AS surge_alarm, count(raised) > 0 AS error_alarm,
    max(quality_score) AS quality_score, max(issues) AS issues_found, max(recommendation) = 'REVIEW' AS quality_alarm,
    max(issues) > 0 AS issue_alarm
FROM (SELECT *, date_trunc('hour', placed_at) AS hour_start FROM runs) LEFT JOIN alarms USING (calendar_id, run_type, hour_start)
GROUP BY calendar_id, run_type, hour_start
