WITH documents AS (FROM ({{json_documents}}) WHERE file_kind = 'zone_json'),
checked AS (
    SELECT file_id, record_no,
        if(timezone <> '', [], ['timezone']) || if(country <> '', [], ['country'])
        || if(utc_offset IS NOT NULL, [], ['utcOffset']) AS failed
    FROM ({{json_elements}})
)
FROM ({{document_scores}})
