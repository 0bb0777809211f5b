SELECT k.key_id, k.user_id, k.is_active AND count(request_id) = 0 AS is_active,
    k.is_active AND count(request_id) > 0 AS changed, count(request_id) AS commands,
    timezone('UTC', min(ts)) AS first_command_at
FROM api_keys k LEFT JOIN (FROM api_requests WHERE request_kind = 'revoke_key') USING (key_id, user_id)
GROUP BY k.key_id, k.user_id, k.is_active
