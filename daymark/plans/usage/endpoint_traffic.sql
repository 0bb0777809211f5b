SELECT endpoint, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, count(*) AS calls,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors, avg(response_ms) AS avg_ms
FROM ({{calls}}) GROUP BY ALL
