WITH checked AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(lat, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(lat AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(lng, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(lng AS DOUBLE) END AS longitude,
        CASE WHEN coalesce(lat, '') = '' OR coalesce(lng, '') = '' THEN 'missing_field'
            WHEN latitude IS NULL OR abs(latitude) > 90 THEN 'bad_latitude'
            WHEN longitude IS NULL OR abs(longitude) > 180 THEN 'bad_longitude' END AS error_code
    FROM api_requests WHERE request_kind = 'zone_point'
)
SELECT request_id, if(box_id IS NULL, 'unresolved', 'resolved') AS status, latitude, longitude, box_id,
    coalesce(timezone, 'UTC') AS timezone, coalesce(offset_text, '+00:00') AS offset_text, coalesce(dst, false) AS dst
FROM checked LEFT JOIN zone_boxes ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lng AND max_lng
WHERE error_code IS NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY box_id) = 1
UNION ALL BY NAME
SELECT request_id, error_code AS status FROM checked WHERE error_code IS NOT NULL
