SELECT file_id, record_no, calendar_id, date_text, holiday_name, country, holiday_type,
    CASE WHEN json_type(e, '$.regions') = 'ARRAY' THEN coalesce(array_to_string(
        [r ->> '$' FOR r IN json_extract(e, '$.regions[*]') IF json_type(r) = 'VARCHAR'], ','), '') END AS regions,
    note, url AS source, timezone('UTC', fetched_at) AS extracted_at,
    bool_and(has_real_date) OVER (PARTITION BY calendar_id) AS staged
FROM ({{json_elements}})
WHERE file_kind = 'holiday_json' AND is_object
