SELECT 'USER#' || user_id AS pk, strftime(ts, 'USAGE#%Y-%m-%dT%H:%M:%S.%gZ') AS sk, event_id, endpoint, status_code,
    response_ms, bytes_sent, 'DATE#' || usage_day AS date_pk, 'TIER#' || coalesce(tier, 'free') AS tier_pk,
    floor(epoch_us(ts) / 1000000)::BIGINT + 7776000 AS expires_epoch, count(*) OVER (PARTITION BY pk, sk) AS calls
FROM ({{calls}})
QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY received_at DESC, event_id DESC) = 1
