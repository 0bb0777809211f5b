-- The records of the CSV documents as lists of values, each with its file's headers.
WITH documents AS (
    SELECT * EXCLUDE (body), [
        [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+')
        IF line <> chr(13)
    ] AS records
    FROM source_files
    WHERE file_kind IN ('national_csv', 'state_csv') AND http_status = 200
)
SELECT * EXCLUDE (records), records[1] AS headers,
    unnest(records[2:]) AS fields, generate_subscripts(records[2:], 1)::INT AS record_no
FROM documents
