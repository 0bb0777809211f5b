WITH years (y) AS (VALUES (2024), (2025), (2026), (2027)),
generated AS (
    SELECT calendar_id, h.* EXCLUDE (country)
    FROM (SELECT DISTINCT calendar_id FROM holiday_store), ({{statutory_holidays}}) h
    WHERE country = 'AU'
)
SELECT generated.*, if(s.sk IS NULL, 'inserted', 'replaced') AS outcome
FROM generated LEFT JOIN holiday_store s USING (calendar_id, pk, sk)
