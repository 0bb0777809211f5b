SELECT api_key, usage_day, count(*) AS calls, 100 * count(*) / 10000 AS percent_used,
    greatest(count(*) - 10000, 0) AS calls_over
FROM ({{calls}}) WHERE api_key IS NOT NULL GROUP BY ALL
