WITH calendars AS (
    SELECT calendar_id, count(*) FILTER (failed) AS sources_failed
    FROM (
        SELECT calendar_id, http_status IS DISTINCT FROM 200 OR body IS NULL AS failed
        FROM source_files WHERE file_kind = 'national_csv'
        UNION ALL SELECT calendar_id, false FROM holiday_store
    ) GROUP BY ALL
), plan AS ({{unified_merge_plan}}),
deduplicated AS ({{refreshed_items}}),
scores AS (WITH holiday_store AS (FROM deduplicated) FROM ({{unified_quality_gate}})),
counters AS (
    SELECT calendar_id, any_value(sources_failed) AS sources_failed, coalesce(sum(feed_rows), 0)::BIGINT AS extracted,
        count(outcome) AS transformed, count(*) FILTER (outcome = 'new') AS new_records,
        count(*) FILTER (outcome = 'updated') AS updated_records,
        count(*) FILTER (outcome = 'unchanged') AS duplicates_found,
        count(*) FILTER (outcome = 'conflict') AS duplicates_prevented
    FROM calendars LEFT JOIN plan USING (calendar_id) GROUP BY calendar_id
), merges AS (SELECT calendar_id, count(*) AS merged FROM deduplicated WHERE merged_from > 1 GROUP BY ALL)
SELECT counters.*, coalesce(merged, 0) AS groups_merged, coalesce(total_records, 0) AS store_items,
    coalesce(quality_score, 0) AS quality_score, coalesce(recommendation, 'REVIEW') AS recommendation
FROM counters LEFT JOIN merges USING (calendar_id) LEFT JOIN scores USING (calendar_id)
