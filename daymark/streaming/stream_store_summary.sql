WITH cleaned AS ({{cleaned_items}}),
purged AS (WITH holiday_store AS (FROM cleaned) FROM ({{country_purge}})),
stages AS (
    SELECT 'loaded' AS stage, calendar_id, pk, holiday_date, holiday_name, regions, data_source FROM holiday_store
    UNION ALL SELECT 'cleaned', calendar_id, pk, holiday_date, holiday_name, regions, data_source FROM cleaned
    UNION ALL SELECT 'purged', calendar_id, pk, holiday_date, holiday_name, regions, data_source
    FROM cleaned SEMI JOIN purged USING (calendar_id, pk, sk)
), numbered AS (
    SELECT *, if(holiday_date IS NULL OR holiday_name IS NULL, 0,
        row_number() OVER (PARTITION BY stage, calendar_id, pk, holiday_date, holiday_name)) AS copy_no
    FROM stages
)
SELECT stage, calendar_id, pk, count(*) AS items, count(*) FILTER (list_contains(regions, 'ALL')) AS national_items,
    count(*) FILTER (data_source IS NULL) AS unsourced_items, count(*) FILTER (copy_no = 1) AS holidays,
    count(*) FILTER (copy_no = 2) AS duplicated_holidays
FROM numbered GROUP BY ALL
