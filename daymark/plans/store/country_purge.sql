SELECT calendar_id, pk, sk, holiday_date, holiday_name, country
FROM holiday_store
WHERE pk NOT IN ('COUNTRY#AU#2024', 'COUNTRY#AU#2025', 'COUNTRY#AU#2026', 'COUNTRY#AU#2027', 'COUNTRY#AU')
