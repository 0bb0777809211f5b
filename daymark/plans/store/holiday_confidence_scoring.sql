WITH claims AS (
    SELECT witness, calendar_id, country, holiday_name,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS claimed
    FROM (
        SELECT 'feed' AS witness, calendar_id, country, holiday_name, date_text FROM holiday_feed
        UNION ALL SELECT 'json', calendar_id, country, holiday_name, date_text FROM ({{holiday_json_landing}})
    )
    UNION ALL SELECT 'national', calendar_id, 'AU', holiday_name, holiday_date FROM ({{national_csv_parse}})
    UNION ALL SELECT 'state', calendar_id, 'AU', holiday_name, holiday_date FROM ({{state_csv_parse}})
    UNION ALL SELECT 'rules', calendar_id, country, holiday_name, holiday_date FROM ({{rule_calendar_expand}})
), items AS (
    FROM holiday_store WHERE country IS NOT NULL AND holiday_date IS NOT NULL AND holiday_name IS NOT NULL
), heard AS (
    SELECT i.calendar_id, pk, sk, witness, claimed,
        bool_or(claimed = holiday_date) OVER (PARTITION BY i.calendar_id, pk, sk, witness) AS confirms
    FROM items i JOIN claims c ON c.calendar_id = i.calendar_id AND c.country = i.country AND year(claimed) = year(holiday_date)
        AND nullif(regexp_replace(lower(c.holiday_name), '[^\p{L}\p{Nd}]', '', 'g'), '')
            = regexp_replace(lower(i.holiday_name), '[^\p{L}\p{Nd}]', '', 'g')
), favourites AS (
    SELECT calendar_id, pk, sk, first(claimed ORDER BY votes DESC, claimed) AS favourite
    FROM (SELECT calendar_id, pk, sk, claimed, count(DISTINCT witness) AS votes FROM heard WHERE NOT confirms GROUP BY ALL)
    GROUP BY ALL
), counted AS (
    SELECT calendar_id, pk, sk, holiday_date, holiday_name, (count(DISTINCT witness) FILTER (confirms))::INT AS confirming,
        (count(DISTINCT witness) FILTER (NOT confirms))::INT AS disputing
    FROM items LEFT JOIN heard USING (calendar_id, pk, sk) GROUP BY ALL
)
SELECT counted.*, confirming / nullif(confirming + disputing, 0) AS confidence,
    if(disputing > confirming, favourite, NULL) AS suggested_date
FROM counted LEFT JOIN favourites USING (calendar_id, pk, sk)
