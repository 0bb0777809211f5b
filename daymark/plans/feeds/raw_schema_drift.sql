WITH seen AS (
    SELECT calendar_id, file_kind, m.key AS field_name, fetched_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AS is_new,
        CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS kind
    FROM ({{json_elements}}), json_each(e) m
    WHERE is_object AND m.type <> 'NULL'
), sides AS (
    SELECT calendar_id, file_kind, field_name, is_new, if(count(DISTINCT kind) > 1, 'mixed', min(kind)) AS kind
    FROM seen GROUP BY calendar_id, file_kind, field_name, is_new
), compared AS (
    SELECT calendar_id, file_kind, field_name, min(kind) FILTER (NOT is_new) AS old_type, min(kind) FILTER (is_new) AS new_type
    FROM sides GROUP BY ALL
)
SELECT *,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'missing'
        WHEN old_type <> new_type THEN 'retyped' ELSE 'same' END AS drift,
    coalesce(new_type, old_type) AS catalog_type
FROM compared
