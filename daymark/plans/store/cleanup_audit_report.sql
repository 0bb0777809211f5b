WITH facts AS (
    SELECT calendar_id, 'before' AS fact FROM holiday_store WHERE country = 'AU'
    UNION ALL SELECT calendar_id, issue FROM ({{cleanup_dry_run}})
    UNION ALL SELECT calendar_id, 'case_fix' FROM ({{cleanup_dry_run}})
        WHERE issue = 'case_inconsistency' GROUP BY calendar_id, pk, sk
    UNION ALL SELECT calendar_id, 'finding' FROM ({{national_duplication_findings}})
    UNION ALL SELECT calendar_id,
            unnest(['after', if(lacked_metadata, 'metadata', NULL), if(original_regions IS NULL, NULL, 'fold')])
        FROM ({{cleaned_items}}) WHERE country = 'AU'
)
SELECT calendar_id, count(*) FILTER (fact = 'before') AS total_records,
    count(*) FILTER (fact = 'case_inconsistency') AS case_inconsistencies,
    count(*) FILTER (fact = 'missing_data_source') AS missing_data_source,
    count(*) FILTER (fact = 'invalid_regions') AS invalid_regions,
    count(*) FILTER (fact = 'finding') AS duplicate_national_holidays,
    count(*) FILTER (fact = 'case_fix') AS case_fixes,
    count(*) FILTER (fact = 'fold') AS holidays_consolidated,
    count(*) FILTER (fact = 'metadata') AS metadata_added,
    total_records - 7 * holidays_consolidated AS estimated_records_after,
    count(*) FILTER (fact = 'after') AS records_after
FROM facts GROUP BY calendar_id
