WITH received AS (SELECT *, text AS received_text FROM documents)
FROM ({{audit_copy}})
