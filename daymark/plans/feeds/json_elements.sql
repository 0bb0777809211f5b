-- Every element of a JSON document, with its members of the expected type.
WITH listed AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS e, (generate_subscripts(elements, 1) - 1)::INT AS record_no
    FROM ({{json_documents}})
)
SELECT *, coalesce(json_type(e) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN e ->> '$.date' END AS date_text,
    CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS holiday_name,
    CASE WHEN json_type(e, '$.country') = 'VARCHAR' THEN e ->> '$.country' END AS country,
    CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN e ->> '$.type' END AS holiday_type,
    CASE WHEN json_type(e, '$.note') = 'VARCHAR' THEN e ->> '$.note' END AS note,
    CASE WHEN json_type(e, '$.timezone') = 'VARCHAR' THEN e ->> '$.timezone' END AS timezone,
    CASE WHEN json_type(e, '$.city') = 'VARCHAR' THEN e ->> '$.city' END AS city,
    CASE WHEN json_type(e, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e ->> '$.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(e, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e ->> '$.lng')::DOUBLE END AS lng,
    CASE WHEN json_type(e, '$.utcOffset') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (e ->> '$.utcOffset')::DOUBLE END AS utc_offset,
    coalesce(regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
        AND try_cast(date_text AS DATE) IS NOT NULL, false) AS has_real_date
FROM listed
