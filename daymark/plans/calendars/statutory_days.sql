-- Every day of the "years", and whether it is a business day in New South Wales.
SELECT d, isodow(d) > 5 AS is_weekend, NOT is_weekend AND d NOT IN (
    SELECT holiday_date FROM ({{statutory_holidays}})
    WHERE country = 'AU' AND (regions = 'ALL' OR contains(regions, 'NSW'))) AS is_business
FROM (SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM years)
