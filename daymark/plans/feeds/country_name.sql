CASE upper(country)
    WHEN 'AU' THEN 'Australia' WHEN 'UK' THEN 'United Kingdom' WHEN 'GB' THEN 'United Kingdom'
    WHEN 'DE' THEN 'Germany' WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada'
    WHEN 'NZ' THEN 'New Zealand' WHEN 'FR' THEN 'France' WHEN 'IT' THEN 'Italy' WHEN 'ES' THEN 'Spain'
    ELSE country END
