-- Scores the "documents" by their "checked" records, each of which lists the checks it "failed".
WITH totals AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (len(failed) = 0) AS passed,
        flatten(list([record_no || ':' || f FOR f IN failed] ORDER BY record_no)) AS errors
    FROM checked GROUP BY file_id
)
SELECT file_id, coalesce(records, 0) AS record_count, coalesce(passed, 0) AS valid_count,
    coalesce(len(errors), 0) AS error_count,
    coalesce((20000 * passed + records) // (2 * records), 0) / 100 AS score,
    elements IS NOT NULL AND error_count = 0 AS is_valid,
    CASE WHEN elements IS NULL THEN 'unreadable' ELSE coalesce(array_to_string(errors[:10], ','), '') END AS first_errors
FROM documents LEFT JOIN totals USING (file_id)
