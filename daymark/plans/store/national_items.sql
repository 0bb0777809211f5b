-- The dated Australian items that bear the name of a national holiday.
SELECT * FROM holiday_store
WHERE country = 'AU' AND holiday_date IS NOT NULL
    AND holiday_name IN ('New Year''s Day', 'Australia Day', 'Good Friday', 'Easter Saturday', 'Easter Monday',
        'Anzac Day', 'Christmas Day', 'Boxing Day')
