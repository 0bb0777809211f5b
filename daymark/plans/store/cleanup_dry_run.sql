WITH elements AS (
    SELECT calendar_id, pk, sk, unnest(regions) AS region, generate_subscripts(regions, 1)::INT AS place
    FROM holiday_store WHERE country = 'AU'
)
SELECT calendar_id, pk, sk, 'case_inconsistency' AS issue, place AS element_no, region AS detail
FROM elements WHERE region <> upper(region)
UNION ALL
SELECT calendar_id, pk, sk, 'missing_data_source', 0, NULL FROM holiday_store WHERE country = 'AU' AND data_source IS NULL
UNION ALL
SELECT calendar_id, pk, sk, 'invalid_regions', 0, string_agg(DISTINCT region, ',' ORDER BY region)
FROM elements WHERE region NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT', 'ALL')
GROUP BY calendar_id, pk, sk
