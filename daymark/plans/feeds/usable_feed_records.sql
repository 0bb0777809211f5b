-- Each pushed record with a real date, a name and a country, once, with the keys of its item.
WITH dated AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS holiday_date,
        list_sort(list_filter(regions, lambda r: r IS NOT NULL)) AS listed
    FROM holiday_feed
)
SELECT *,
    'COUNTRY#' || country || '#' || year(holiday_date) AS pk,
    'HOLIDAY#' || date_text || '#' || replace(holiday_name, ' ', '_') || '#'
        || CASE WHEN len(listed) > 0 THEN array_to_string(listed, '_') ELSE 'ALL' END AS sk
FROM dated
WHERE holiday_date IS NOT NULL AND holiday_name IS NOT NULL AND country IS NOT NULL
