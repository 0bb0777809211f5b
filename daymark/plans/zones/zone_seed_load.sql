SELECT calendar_id, country, timezone, record_id, 'COUNTRY#' || country AS pk, 'TIMEZONE#' || timezone AS sk, city,
    stated_offset AS utc_offset, stated_offset / 3600 AS utc_offset_hours,
    CASE stated_offset WHEN 0 THEN 'GMT' WHEN 3600 THEN 'CET' WHEN 28800 THEN 'AWST' WHEN 36000 THEN 'AEST'
        WHEN 39600 THEN 'AEDT' ELSE 'UTC' END AS timezone_abbr,
    if(stated_offset > 0, 3600, 0) AS dst_offset,
    if(country = 'AU' AND city IN ('Brisbane', 'Perth'), false, true) AS has_dst
FROM zone_feed
WHERE timezone IS NOT NULL AND country IS NOT NULL AND stated_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY calendar_id, country, timezone ORDER BY record_id DESC) = 1
