SELECT file_id, record_no, calendar_id, timezone, country, city, lat, lng,
    CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN 'point' ELSE 'place' END AS layout,
    CASE layout WHEN 'point' THEN utc_offset * 3600 ELSE utc_offset END AS offset_seconds
FROM ({{json_elements}})
WHERE file_kind = 'zone_json' AND is_object
