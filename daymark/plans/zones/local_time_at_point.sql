WITH points AS (
    SELECT request_id, located.timezone, known_zone, ts, date_trunc('year', timezone('UTC', ts))::TIMESTAMP AS new_year
    FROM ({{timezone_lookup}}) located LEFT JOIN ({{iana_zones}}) USING (timezone) JOIN api_requests USING (request_id)
    WHERE status = 'resolved'
), probed AS (
    SELECT *, [date_diff('second', t, timezone(known_zone, timezone('UTC', t)))::INT
        FOR t IN [timezone('UTC', ts), new_year, new_year + INTERVAL 6 MONTH]] AS offsets
    FROM points
)
SELECT request_id, timezone, offsets[1] AS utc_offset, offsets[1] - least(offsets[2], offsets[3]) AS dst_offset,
    dst_offset > 0 AS is_dst_active, strftime(timezone(known_zone, ts), '%Y-%m-%d %H:%M:%S') AS local_time
FROM probed
