WITH counted AS (
    SELECT key_id, count(*) AS made, max(ts) AS latest
    FROM ({{calls}}) JOIN (FROM api_keys QUALIFY key_id = min(key_id) OVER (PARTITION BY api_key)) USING (api_key)
    WHERE is_active AND (expires_at IS NULL OR timezone('UTC', expires_at) >= ts)
    GROUP BY key_id
)
SELECT key_id, user_id, coalesce(made, 0) AS new_calls, coalesce(usage_count, 0) + new_calls AS usage_count,
    greatest(timezone('UTC', last_used_at), latest) AS last_used_at
FROM api_keys LEFT JOIN counted USING (key_id)
