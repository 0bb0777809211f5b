WITH items AS (
    SELECT *, coalesce([pk || '|' || sk FOR r IN regions IF r <> upper(r)], []) AS miscased,
        if(data_source IS NULL, [pk || '|' || sk], []) AS sourceless
    FROM holiday_store
), issues AS (
    SELECT calendar_id, count(*) AS total_items, flatten(list(miscased ORDER BY pk, sk)) AS miscased,
        flatten(list(sourceless ORDER BY pk, sk)) AS sourceless
    FROM items GROUP BY calendar_id
)
SELECT calendar_id, total_items, len(miscased) AS case_issues, len(sourceless) AS missing_metadata,
    case_issues + missing_metadata AS issues_found, issues_found = 0 AS passed,
    100 - 100 * issues_found / total_items AS score,
    coalesce(array_to_string(miscased[:5], ';'), '') AS case_samples,
    coalesce(array_to_string(sourceless[:5], ';'), '') AS metadata_samples
FROM issues
