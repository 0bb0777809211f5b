WITH picked AS (
    SELECT *, fields[list_position(headers, 'Date')] AS date_text,
        trim(fields[list_position(headers, 'Holiday Name')], ' ') AS holiday_name,
        upper(trim(fields[list_position(headers, 'Jurisdiction')], ' ')) AS jurisdiction
    FROM ({{csv_records}})
    WHERE file_kind = 'national_csv' AND regexp_full_match(source_label, '\d{4}')
)
SELECT file_id, record_no, calendar_id, try_strptime(date_text, '%Y%m%d')::DATE AS holiday_date, holiday_name,
    if(jurisdiction = 'NAT', 'ALL', jurisdiction) AS region_code,
    try_cast(source_label AS INT) AS holiday_year, 'national_portal' AS data_source
FROM picked
WHERE regexp_full_match(date_text, '\d{8}') AND year(holiday_date) > 0
    AND holiday_name IS NOT NULL AND jurisdiction IS NOT NULL
