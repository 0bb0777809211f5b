WITH picked AS (
    SELECT *,
        trim(fields[list_position([lower(h) IN ('date', 'day', 'holiday_date') FOR h IN headers], true)], ' ') AS date_text,
        trim(fields[list_position(
            [lower(h) IN ('name', 'holiday', 'significance', 'holiday_name') FOR h IN headers], true)], ' ') AS holiday_name
    FROM ({{csv_records}})
    WHERE file_kind = 'state_csv' AND source_label IS NOT NULL
)
SELECT file_id, record_no, calendar_id,
    CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(date_text, '%d/%m/%Y')
        WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN regexp_full_match(date_text, '\d\d?-\d\d?-\d{4}') THEN try_strptime(date_text, '%d-%m-%Y')
        WHEN regexp_full_match(date_text, '\d{8}') THEN try_strptime(date_text, '%Y%m%d') END::DATE AS holiday_date,
    holiday_name, upper(source_label) AS region_code, year(holiday_date)::INT AS holiday_year,
    lower(source_label) || '_government' AS data_source
FROM picked
WHERE holiday_name <> '' AND year(holiday_date) >= 2024
