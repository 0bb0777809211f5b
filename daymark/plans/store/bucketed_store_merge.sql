SELECT if(regexp_full_match(pk, 'COUNTRY#[A-Z]{2}(#[0-9]{4})?'), replace(pk[9:], '#', '-'), 'other') AS country_year,
    count(*) AS items, count(*) FILTER (outcome <> 'kept') AS items_written, bool_and(outcome = 'kept') AS kept_files
FROM ({{holiday_store_upsert}})
GROUP BY ALL
