-- The JSON documents that were answered, with their elements if they are a valid array.
SELECT * EXCLUDE (body),
    CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN json_extract(try_cast(body AS JSON), '$[*]') END AS elements
FROM source_files
WHERE file_kind IN ('holiday_json', 'zone_json') AND http_status = 200
