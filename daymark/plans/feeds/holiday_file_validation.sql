WITH documents AS (FROM ({{json_documents}}) WHERE file_kind = 'holiday_json'),
checked AS (
    SELECT file_id, record_no,
        if(has_real_date, [], ['date']) || if(holiday_name <> '', [], ['name'])
        || if(country IN ('AU', 'UK', 'DE'), [], ['country'])
        || if(holiday_type IN ('public', 'bank', 'observance'), [], ['type']) AS failed
    FROM ({{json_elements}})
)
FROM ({{document_scores}})
