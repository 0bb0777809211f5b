WITH kinds (period_kind) AS (VALUES ('day'), ('month')),
questions AS (
    SELECT DISTINCT user_id, period_kind, date_trunc(period_kind, timezone('UTC', ts))::DATE AS period_start
    FROM api_requests, kinds
), items AS (
    SELECT sk, calls.*, period_kind, date_trunc(period_kind, ts)::DATE AS period_start
    FROM ({{usage_metering_load}}) JOIN ({{calls}}) calls USING (event_id), kinds
)
SELECT user_id, period_kind, period_start, count(sk) OVER (question ORDER BY sk) AS seq_no,
    count(sk) OVER question AS match_count, sk, event_id, endpoint, http_method, status_code, response_ms, bytes_sent,
    api_key, if(sk IS NULL, NULL, coalesce(tier, 'free')) AS tier
FROM questions LEFT JOIN items USING (user_id, period_kind, period_start)
WINDOW question AS (PARTITION BY user_id, period_kind, period_start)
