SELECT user_id, period_kind, date_trunc(period_kind, ts)::DATE AS period_start, count(*) AS calls,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes, max(ts) AS last_call_at
FROM (SELECT *, unnest(['day', 'month']) AS period_kind FROM ({{calls}}))
GROUP BY ALL
