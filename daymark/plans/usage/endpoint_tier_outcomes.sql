SELECT endpoint, coalesce(tier, 'free') AS tier, count(*) AS requests, count(*) FILTER (status_code < 400) AS successes,
    count(*) FILTER (status_code >= 400) AS errors, 100 * errors / requests AS error_rate
FROM ({{calls}}) GROUP BY 1, 2
