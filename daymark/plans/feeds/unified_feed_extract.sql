WITH lines AS (
    SELECT file_id, calendar_id, url, unnest(string_split(body, chr(10))) AS line,
        (generate_subscripts(string_split(body, chr(10)), 1) - 1)::INT AS line_no
    FROM source_files WHERE file_kind = 'national_csv' AND http_status = 200
), split AS (
    SELECT *, [regexp_replace(f, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') FOR f IN string_split(line, ',')] AS fields,
        trim(fields[2], '"') AS name, upper(fields[3]) AS jurisdiction
    FROM lines WHERE line_no > 0
)
SELECT file_id, line_no, calendar_id, try_strptime(replace(fields[1], '-', ''), '%Y%m%d')::DATE AS holiday_date,
    CASE WHEN name = 'ANZAC Day' THEN 'Anzac Day' WHEN name = 'New Years Day' THEN 'New Year''s Day'
        WHEN name IN ('Australia Day Holiday', 'Christmas Day Holiday', 'Boxing Day Holiday')
            THEN replace(name, ' Holiday', '')
        ELSE name END AS holiday_name,
    CASE WHEN jurisdiction IN ('NAT', 'NATIONAL', 'FEDERAL', 'COMMONWEALTH', 'ALL') THEN 'ALL'
        WHEN jurisdiction IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT') THEN jurisdiction
        WHEN contains(name, 'Melbourne Cup') THEN 'VIC'
        WHEN contains(name, 'Bank Holiday') AND contains(url, 'NSW') THEN 'NSW'
        ELSE 'ALL' END AS region_code
FROM split
WHERE len(fields) >= 3 AND regexp_full_match(fields[1], '\d{8}|\d{4}-\d\d-\d\d') AND year(holiday_date) > 0
