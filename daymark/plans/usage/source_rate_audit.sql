WITH loads AS (
    SELECT source_ip, date_trunc('second', ts) AS at_second, count(*) OVER (PARTITION BY source_ip
        ORDER BY date_trunc('second', ts) RANGE BETWEEN INTERVAL 299 SECOND PRECEDING AND CURRENT ROW) AS recent
    FROM ({{calls}}) WHERE source_ip IS NOT NULL
)
SELECT source_ip, count(*) AS calls, max(recent) AS peak_load, first(at_second ORDER BY recent DESC, at_second) AS peak_second,
    count(DISTINCT at_second) FILTER (recent > 2000) AS seconds_over, min(at_second) FILTER (recent > 2000) AS first_over
FROM loads GROUP BY source_ip
