SELECT calendar_id, index_year,
    (row_number() OVER (PARTITION BY calendar_id, index_year ORDER BY holiday_date, country NULLS LAST, pk, sk))::INT AS seq_no,
    holiday_date, country, holiday_name, pk, sk
FROM (SELECT *, coalesce(holiday_year, year(holiday_date))::INT AS index_year FROM holiday_store)
WHERE holiday_date IS NOT NULL
