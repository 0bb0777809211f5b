WITH items AS (
    SELECT *, [upper(r) FOR r IN regions] AS recased, recased IS DISTINCT FROM regions AS case_fixed,
        data_source IS NULL AS source_added
    FROM holiday_store WHERE country = 'AU'
)
SELECT calendar_id, pk, sk,
    if(recased IS NULL, NULL, coalesce(list_aggregate(recased, 'string_agg', ','), '')) AS regions,
    coalesce(data_source,
        if(recased[1] = 'ALL' OR case_fixed OR last_updated IS NOT NULL, 'government_api', 'legacy_import')) AS data_source,
    if(case_fixed OR source_added, TIMESTAMP '2025-07-01', timezone('UTC', last_updated)) AS last_updated,
    case_fixed, source_added
FROM items
