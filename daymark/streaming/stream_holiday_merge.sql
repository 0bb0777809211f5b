WITH records AS (
    SELECT calendar_id, pk, sk, record_id, s.sk IS NOT NULL AS is_stored, s.item_version AS stored_version,
        {'kind': r.holiday_type, 'fixed': r.is_fixed} AS says, {'kind': s.holiday_type, 'fixed': s.is_fixed} AS stored,
        is_stored AND stored_version IS NULL AS locked
    FROM ({{usable_feed_records}}) r LEFT JOIN holiday_store s USING (calendar_id, pk, sk)
), judged AS (
    SELECT *, CASE
        WHEN locked THEN if(says IS NOT DISTINCT FROM stored, 'unchanged', 'conflict')
        WHEN row_number() OVER item = 1 AND NOT is_stored THEN 'insert'
        WHEN says IS NOT DISTINCT FROM lag(says, 1, stored) OVER item THEN 'unchanged'
        ELSE 'update' END AS effect
    FROM records WINDOW item AS (PARTITION BY calendar_id, pk, sk ORDER BY record_id)
)
SELECT calendar_id, pk, sk,
    last(if(locked, stored, says).kind ORDER BY record_id) AS holiday_type,
    last(if(locked, stored, says).fixed ORDER BY record_id) AS is_fixed,
    (if(is_stored, stored_version, 1) + count(*) FILTER (effect = 'update'))::INT AS item_version,
    count(*) FILTER (effect = 'insert') AS inserts, count(*) FILTER (effect = 'update') AS updates,
    count(*) FILTER (effect = 'unchanged') AS unchanged, count(*) FILTER (effect = 'conflict') AS conflicts
FROM judged GROUP BY calendar_id, pk, sk, is_stored, stored_version
