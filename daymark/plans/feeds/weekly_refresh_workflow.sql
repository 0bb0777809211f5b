WITH calendars AS (
    SELECT calendar_id FROM holiday_feed UNION SELECT calendar_id FROM zone_feed
    UNION SELECT calendar_id FROM holiday_store
), holidays AS (
    SELECT calendar_id, count(*) AS staged,
        count(*) FILTER (holiday_name <> '' AND country IN ('AU', 'UK', 'DE')
            AND holiday_type IN ('public', 'bank', 'observance')) AS passed
    FROM ({{holiday_etl}}) GROUP BY ALL
), zones AS (
    SELECT calendar_id, count(*) AS staged, count(*) FILTER (country <> '') AS passed
    FROM zone_feed SEMI JOIN ({{iana_zones}}) USING (timezone)
    WHERE country IS NOT NULL GROUP BY ALL
), upserted AS ({{holiday_store_upsert}}),
scores AS (WITH holiday_store AS (FROM upserted) FROM ({{store_quality_gate}}))
SELECT calendar_id,
    coalesce(holidays.staged, 0) AS holidays_staged, coalesce(holidays.passed, 0) AS holidays_valid,
    coalesce(zones.staged, 0) AS zones_staged, coalesce(zones.passed, 0) AS zones_valid,
    coalesce(total_records, 0) AS store_items, coalesce(quality_score, 0) AS quality_score,
    coalesce(recommendation, 'REVIEW') AS recommendation
FROM calendars
LEFT JOIN holidays USING (calendar_id) LEFT JOIN zones USING (calendar_id) LEFT JOIN scores USING (calendar_id)
