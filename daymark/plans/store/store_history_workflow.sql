WITH deduplicated AS (
    SELECT calendar_id, pk, d.sk, holiday_date, holiday_name, d.holiday_type, d.country, d.regions,
        (SELECT first(s.is_fixed ORDER BY s.sk) FROM holiday_store s
            WHERE s.calendar_id = d.calendar_id AND s.pk = d.pk AND if(merged_from > 1,
                s.holiday_date = d.holiday_date AND s.holiday_name = d.holiday_name, s.sk = d.sk)) AS is_fixed
    FROM ({{deduplicated_items}}) d
), migrated AS (
    FROM deduplicated
    UNION ALL
    SELECT d.* REPLACE (new_pk AS pk, new_sk AS sk)
    FROM deduplicated d
    JOIN (WITH holiday_store AS (FROM deduplicated) FROM ({{legacy_key_migration}})) m
        ON m.calendar_id = d.calendar_id AND m.pk = d.pk AND m.sk = d.sk
    WHERE inserted
), loaded AS (WITH holiday_store AS (FROM migrated) FROM ({{holiday_store_upsert}})),
purged AS (WITH holiday_store AS (FROM loaded) FROM ({{country_purge}})),
versions AS (
    SELECT *, 2 AS version FROM migrated
    UNION ALL BY NAME SELECT *, unnest([3, 5]) AS version FROM loaded
    UNION ALL BY NAME SELECT *, 4 AS version FROM loaded SEMI JOIN purged USING (calendar_id, pk, sk)
), stretches AS (
    SELECT *, version - row_number() OVER (
        PARTITION BY calendar_id, pk, sk, holiday_date, holiday_name, holiday_type, country, is_fixed ORDER BY version
    ) AS stretch
    FROM versions
)
SELECT calendar_id, pk, sk, min(version) AS from_version, max(version) AS to_version,
    holiday_date, holiday_name, holiday_type, country, is_fixed
FROM stretches
GROUP BY calendar_id, pk, sk, holiday_date, holiday_name, holiday_type, country, is_fixed, stretch
