SELECT calendar_id, (row_number() OVER (PARTITION BY calendar_id ORDER BY pk, sk))::INT AS sample_no,
    pk, sk, holiday_date, holiday_name, country, count(*) OVER (PARTITION BY calendar_id) AS total_items
FROM holiday_store
QUALIFY sample_no <= 100
