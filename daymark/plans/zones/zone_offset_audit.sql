WITH zones AS (
    SELECT timezone, [date_diff('second', t, timezone(known_zone, timezone('UTC', t)))::INT
        FOR t IN [TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01']] AS offsets,
        list_min(offsets) AS standard_offset, list_max(offsets) AS summer_offset
    FROM ({{iana_zones}})
)
SELECT record_id,
    CASE WHEN offsets IS NULL THEN 'unknown_zone' WHEN stated_offset IS NULL THEN 'missing'
        WHEN stated_offset = standard_offset THEN 'standard' WHEN stated_offset = summer_offset THEN 'summer'
        ELSE 'wrong' END AS verdict,
    standard_offset, summer_offset, standard_offset <> summer_offset AS observes_dst
FROM zone_feed LEFT JOIN zones USING (timezone)
