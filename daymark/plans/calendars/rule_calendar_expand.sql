WITH years (y) AS (FROM range(2015, 2036)),
days AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2035-12-31', INTERVAL 1 DAY))::DATE AS d),
easters AS (SELECT holiday_date + 1 AS easter FROM ({{statutory_holidays}}) WHERE holiday_name = 'Easter Saturday'),
dated AS (
    SELECT r.*, year(d) AS y, d FROM holiday_rules r JOIN days ON month(d) = month_no
    WHERE CASE rule_kind
        WHEN 'fixed' THEN day(d) = day_no
        WHEN 'nth_weekday' THEN isodow(d) = weekday_no AND (day(d) + 6) // 7 = nth
        WHEN 'last_weekday' THEN isodow(d) = weekday_no AND month(d + 7) <> month(d) END
    UNION ALL
    SELECT r.*, year(easter), easter + easter_offset FROM holiday_rules r, easters
    WHERE rule_kind = 'easter' AND easter_offset BETWEEN -366 AND 366
)
SELECT rule_id, y::INT AS rule_year, calendar_id, country, holiday_name, holiday_type, d AS holiday_date,
    dayname(d) AS day_of_week, isodow(d) > 5 AS is_weekend
FROM dated
