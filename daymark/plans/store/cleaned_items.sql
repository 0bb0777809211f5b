-- The holiday table after the cleanup's three steps, with regions still as lists.
WITH recased AS (
    SELECT * REPLACE (
        if(miscased, [upper(r) FOR r IN regions], regions) AS regions,
        if(miscased, TIMESTAMP '2025-07-01', timezone('UTC', last_updated)) AS last_updated)
    FROM (SELECT *, country = 'AU' AND len([r FOR r IN regions IF r <> upper(r)]) > 0 AS miscased FROM holiday_store)
), folds AS (
    WITH holiday_store AS (FROM recased)
    SELECT calendar_id, min(pk) AS pk, 'HOLIDAY#' || holiday_date || '#' || replace(holiday_name, ' ', '_') AS sk,
        holiday_date, holiday_name, country,
        list_sort(list_distinct(flatten(list(coalesce(regions, []))))) AS original_regions
    FROM ({{national_items}})
    GROUP BY calendar_id, holiday_date, holiday_name, country
    HAVING count(*) > 1 AND len(original_regions) >= 6
), folded AS (
    FROM recased
    ANTI JOIN folds USING (calendar_id, holiday_date, holiday_name, country)
    ANTI JOIN folds overwriting USING (calendar_id, pk, sk)
    UNION ALL BY NAME
    SELECT *, ['ALL'] AS regions, 'consolidated_from_duplicates' AS data_source, TIMESTAMP '2025-07-01' AS last_updated
    FROM folds
)
SELECT calendar_id, pk, sk, holiday_date, holiday_name, country, regions, original_regions,
    CASE WHEN data_source IS NOT NULL OR country IS DISTINCT FROM 'AU' THEN data_source
        WHEN holiday_year IS NULL OR holiday_year < 2024 THEN 'legacy_import'
        WHEN last_updated IS NOT NULL THEN 'government_api' ELSE 'manual_entry' END AS data_source,
    if(country = 'AU', coalesce(last_updated, TIMESTAMP '2025-07-01'), last_updated) AS last_updated,
    folded.data_source IS NULL OR folded.last_updated IS NULL AS lacked_metadata
FROM folded
