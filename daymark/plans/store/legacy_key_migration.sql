WITH legacy AS (
    SELECT calendar_id, pk, sk, 'COUNTRY#' || country || '#' || year(holiday_date) AS new_pk,
        'HOLIDAY#' || holiday_date || '#' || replace(holiday_name, ' ', '_') || '#'
            || coalesce(list_aggregate(list_sort(regions), 'string_agg', '_'), 'ALL') AS new_sk,
        'YEAR#' || year(holiday_date) AS index_pk, 'DATE#' || holiday_date AS index_sk
    FROM holiday_store
    WHERE pk = 'COUNTRY#' || country AND holiday_date IS NOT NULL AND holiday_name IS NOT NULL
)
SELECT *, sk = min(sk) OVER (PARTITION BY calendar_id, new_pk, new_sk) AND NOT EXISTS (
    FROM holiday_store s WHERE s.calendar_id = legacy.calendar_id AND s.pk = new_pk AND s.sk = new_sk) AS inserted
FROM legacy
