-- The statutory holidays of the "years", found by looking at every day. Easter is by Meeus's arithmetic.
WITH easters AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
        (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
        make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
    FROM years
), days AS (
    SELECT easter, unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM easters
), descriptions AS (
    SELECT d AS holiday_date, unnest([
        strftime(d, '%m-%d'), 'Easter ' || (d - easter), ((day(d) + 6) // 7) || strftime(d, ' %a %b'),
        if(month(d + 7) <> month(d), strftime(d, 'last %a %b'), NULL)]) AS falls_on
    FROM days
), rules (country, holiday_name, falls_on, regions) AS (VALUES
    ('AU', 'New Year''s Day', '01-01', 'ALL'), ('AU', 'Australia Day', '01-26', 'ALL'),
    ('AU', 'Canberra Day', '2 Mon Mar', 'ACT'), ('AU', 'Adelaide Cup Day', '2 Mon Mar', 'SA'),
    ('AU', 'Eight Hours Day', '2 Mon Mar', 'TAS'), ('AU', 'Good Friday', 'Easter -2', 'ALL'),
    ('AU', 'Easter Saturday', 'Easter -1', 'ALL'), ('AU', 'Easter Monday', 'Easter 1', 'ALL'),
    ('AU', 'Anzac Day', '04-25', 'ALL'), ('AU', 'May Day', '1 Mon May', 'NT'),
    ('AU', 'Western Australia Day', '1 Mon Jun', 'WA'), ('AU', 'Queen''s Birthday', '2 Mon Jun', 'ACT,NSW,NT,SA,TAS,VIC'),
    ('AU', 'Bank Holiday', '1 Mon Aug', 'NSW'), ('AU', 'Picnic Day', '1 Mon Aug', 'NT'),
    ('AU', 'Queen''s Birthday', 'last Mon Sep', 'WA'), ('AU', 'Queen''s Birthday', '1 Mon Oct', 'QLD'),
    ('AU', 'Melbourne Cup Day', '1 Tue Nov', 'VIC'), ('AU', 'Christmas Day', '12-25', 'ALL'),
    ('AU', 'Boxing Day', '12-26', 'ALL'),
    ('UK', 'New Year''s Day', '01-01', 'ALL'), ('UK', 'Good Friday', 'Easter -2', 'ALL'),
    ('UK', 'Easter Monday', 'Easter 1', 'ALL'), ('UK', 'Early May Bank Holiday', '1 Mon May', 'ALL'),
    ('UK', 'Spring Bank Holiday', 'last Mon May', 'ALL'), ('UK', 'Summer Bank Holiday', 'last Mon Aug', 'ALL'),
    ('UK', 'Christmas Day', '12-25', 'ALL'), ('UK', 'Boxing Day', '12-26', 'ALL'),
    ('DE', 'Neujahr', '01-01', 'ALL'), ('DE', 'Karfreitag', 'Easter -2', 'ALL'), ('DE', 'Ostermontag', 'Easter 1', 'ALL'),
    ('DE', 'Tag der Arbeit', '05-01', 'ALL'), ('DE', 'Christi Himmelfahrt', 'Easter 39', 'ALL'),
    ('DE', 'Pfingstmontag', 'Easter 50', 'ALL'), ('DE', 'Tag der Deutschen Einheit', '10-03', 'ALL'),
    ('DE', '1. Weihnachtstag', '12-25', 'ALL'), ('DE', '2. Weihnachtstag', '12-26', 'ALL')
)
SELECT country, 'COUNTRY#' || country || '#' || year(holiday_date) AS pk,
    translate('HOLIDAY#' || holiday_date || '#' || holiday_name || '#' || regions, ' ,', '__') AS sk,
    holiday_date, holiday_name, if(holiday_name LIKE '%Bank Holiday', 'bank', 'public') AS holiday_type, regions,
    if(country = 'AU', falls_on NOT LIKE 'Easter%' AND holiday_name <> 'Queen''s Birthday', falls_on LIKE '__-__') AS is_fixed
FROM descriptions JOIN rules USING (falls_on)
