-- The consolidated holidays with their keys and the outcome of merging each.
WITH incoming AS (
    SELECT calendar_id, holiday_date, holiday_name, feed_rows, string_split(regions, ',') AS listed,
        'COUNTRY#AU#' || year(holiday_date) AS pk,
        'HOLIDAY#' || holiday_date || '#' || replace(holiday_name, ' ', '_') || '#' || replace(regions, ',', '_') AS sk
    FROM ({{unified_feed_consolidate}})
), paired AS (
    SELECT i.*, s.sk AS match_sk, s.item_version AS match_version, s.etl_run_id AS match_run,
        s.holiday_type = 'public' AND s.is_fixed AND s.regions = i.listed AS says_the_same
    FROM incoming i LEFT JOIN holiday_store s
        ON s.calendar_id = i.calendar_id AND s.pk = i.pk AND s.holiday_date = i.holiday_date
        AND s.holiday_name = i.holiday_name AND list_sort(s.regions) = i.listed
    QUALIFY row_number() OVER (PARTITION BY i.calendar_id, i.holiday_date, i.holiday_name ORDER BY s.sk DESC) = 1
), judged AS (
    SELECT *, CASE
        WHEN says_the_same THEN 'unchanged'
        WHEN match_sk = sk AND match_version IS NOT NULL THEN 'updated'
        WHEN match_sk IS NOT NULL THEN 'conflict'
        WHEN EXISTS (FROM holiday_store s WHERE s.calendar_id = p.calendar_id AND s.pk = p.pk AND s.sk = p.sk)
            THEN 'conflict'
        WHEN EXISTS (FROM paired o WHERE o.calendar_id = p.calendar_id AND o.pk = p.pk AND o.sk = p.sk
            AND o.match_sk IS NULL AND o.holiday_name < p.holiday_name) THEN 'conflict'
        ELSE 'new' END AS outcome
    FROM paired p
)
SELECT *, CASE outcome WHEN 'new' THEN 1 WHEN 'updated' THEN match_version + 1 END AS item_version,
    CASE outcome WHEN 'updated' THEN match_run END AS previous_etl_run_id
FROM judged
