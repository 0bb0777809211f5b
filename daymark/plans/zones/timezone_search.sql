WITH asked AS (FROM api_requests WHERE request_kind = 'zone_search'),
matches AS (
    SELECT request_id, record_id, count(*) OVER (PARTITION BY request_id) AS found, z.timezone, z.country, z.city,
        date_diff('second', timezone('UTC', ts), timezone(known_zone, ts))::INT AS utc_offset
    FROM asked a JOIN (FROM zone_feed JOIN ({{iana_zones}}) USING (timezone)) z USING (calendar_id)
    WHERE z.country IS NOT NULL AND coalesce(a.timezone, '') IN ('', z.timezone) AND coalesce(a.city, '') IN ('', z.city)
        AND coalesce(if(upper(a.country) = 'GB', 'UK', upper(a.country)), '') IN ('', z.country)
)
SELECT request_id, record_id, coalesce(found, 0) AS match_count, m.timezone, m.country, m.city, utc_offset
FROM asked LEFT JOIN matches m USING (request_id)
