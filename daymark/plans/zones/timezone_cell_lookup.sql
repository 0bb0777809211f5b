WITH RECURSIVE points AS (
    SELECT request_id, floor(latitude * 100 + 0.5)::INT AS lat_cell, floor(longitude * 100 + 0.5)::INT AS lng_cell,
        epoch_us(ts) AS micros, located.timezone,
        row_number() OVER (PARTITION BY lat_cell, lng_cell ORDER BY ts, request_id) AS place
    FROM ({{timezone_lookup}}) located JOIN api_requests USING (request_id)
    WHERE status IN ('resolved', 'unresolved')
), replayed AS (
    SELECT *, {'id': request_id, 'micros': micros, 'zone': timezone} AS miss FROM points WHERE place = 1
    UNION ALL
    SELECT p.*, if(p.micros - r.miss.micros >= 720 * 3600 * 1000000::BIGINT,
        {'id': p.request_id, 'micros': p.micros, 'zone': p.timezone}, r.miss)
    FROM replayed r JOIN points p ON p.lat_cell = r.lat_cell AND p.lng_cell = r.lng_cell AND p.place = r.place + 1
)
SELECT request_id, lat_cell, lng_cell, miss.id <> request_id AS cache_hit, miss.id AS answered_by,
    miss.zone AS timezone, miss.zone <> replayed.timezone AS differs
FROM replayed
