WITH judged AS (
    SELECT *, CASE WHEN NOT is_active THEN 'revoked' WHEN expires_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'expired'
        ELSE 'usable' END AS state
    FROM api_keys
)
SELECT user_id, count(*) AS total_keys, count(*) FILTER (state = 'usable') AS usable_keys,
    count(*) FILTER (state = 'revoked') AS revoked_keys, count(*) FILTER (state = 'expired') AS expired_keys,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage,
    coalesce(string_agg(key_id::VARCHAR, ',' ORDER BY key_id) FILTER (state = 'usable'), '') AS usable_key_ids
FROM judged GROUP BY user_id
