-- An item's expiry follows from its key, so after a run a key is stored if it was ever loaded and has not expired.
WITH runs (run_at) AS (VALUES (TIMESTAMP '2025-06-01 06:00'), (TIMESTAMP '2025-06-30 06:00'), (TIMESTAMP '2025-07-01 06:00')),
loads AS (
    SELECT user_id, date_trunc('millisecond', ts) AS ts, run_at, count(*) AS calls,
        last(coalesce(bytes_sent, 0) ORDER BY received_at, event_id) AS bytes
    FROM (
        SELECT *, (SELECT coalesce(min(run_at) FILTER (run_at > received_at), max(run_at)) FROM runs) AS run_at
        FROM ({{calls}})
    ) GROUP BY ALL
), states AS (
    SELECT user_id, ts, run_at, calls, last_value(bytes IGNORE NULLS) OVER item AS bytes,
        count(calls) OVER item > 0 AND date_trunc('second', ts) + INTERVAL 90 DAY > run_at AS is_stored
    FROM (FROM (SELECT DISTINCT user_id, ts FROM loads), runs) LEFT JOIN loads USING (user_id, ts, run_at)
    WINDOW item AS (PARTITION BY user_id, ts ORDER BY run_at)
), changes AS (
    SELECT *, lag(is_stored, 1, false) OVER (PARTITION BY user_id, ts ORDER BY run_at) AS was_stored FROM states
)
SELECT run_at, ts::DATE AS usage_day, coalesce(sum(calls), 0)::BIGINT AS calls_loaded,
    count(*) FILTER (was_stored) AS items_before, count(calls) FILTER (NOT was_stored) AS inserted,
    count(calls) FILTER (was_stored) AS replaced, count(*) FILTER (NOT is_stored) AS expired,
    count(*) FILTER (is_stored) AS items_after, coalesce(sum(bytes) FILTER (is_stored), 0)::BIGINT AS bytes_after
FROM changes WHERE was_stored OR calls IS NOT NULL GROUP BY ALL
