-- The holiday table after the unified load and its deduplication.
WITH written AS (FROM ({{unified_merge_plan}}) WHERE outcome IN ('new', 'updated')),
loaded AS (
    SELECT calendar_id, pk, sk, holiday_date, holiday_name, holiday_type, country, regions, item_version, data_source
    FROM holiday_store ANTI JOIN written USING (calendar_id, pk, sk)
    UNION ALL
    SELECT calendar_id, pk, sk, holiday_date, holiday_name, 'public', 'AU', listed, item_version, 'unified' FROM written
)
FROM (WITH holiday_store AS (FROM loaded) FROM ({{deduplicated_items}}))
