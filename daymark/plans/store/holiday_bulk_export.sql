SELECT calendar_id, pk, sk, holiday_date, holiday_name, holiday_type, country, {{country_name}} AS country_name,
    holiday_year, month(holiday_date)::INT AS month_no, day(holiday_date)::INT AS day_no,
    dayname(holiday_date) AS day_of_week, isodow(holiday_date) > 5 AS is_weekend, is_fixed,
    if(regions IS NULL, NULL, coalesce(list_aggregate(regions, 'string_agg', ','), '')) AS regions
FROM holiday_store
WHERE regexp_full_match(pk, 'COUNTRY#[A-Z]{2}#[0-9]{4}')
