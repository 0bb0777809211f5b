SELECT calendar_id, pk, holiday_date, holiday_name, count(*) AS instances
FROM holiday_store
WHERE holiday_date IS NOT NULL AND holiday_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
