WITH periods AS (
    SELECT endpoint, time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS changed_at, count(*) AS errors
    FROM ({{calls}}) WHERE status_code BETWEEN 500 AND 599 AND received_at <= ts + INTERVAL 1 HOUR GROUP BY ALL
), breaching AS (
    SELECT *, changed_at - to_minutes(5 * row_number() OVER (PARTITION BY endpoint ORDER BY changed_at)) AS episode
    FROM periods WHERE errors >= 5
), changes AS (
    SELECT endpoint, unnest([min(changed_at), max(changed_at)]) + INTERVAL 5 MINUTE AS changed_at,
        unnest(['ALARM', 'OK']) AS new_state
    FROM breaching GROUP BY endpoint, episode HAVING count(*) >= 2
)
SELECT changes.*, coalesce(errors, 0) AS server_errors FROM changes LEFT JOIN periods USING (endpoint, changed_at)
