-- The holiday table after deduplication, with regions still as lists.
WITH groups AS (
    SELECT calendar_id, pk, holiday_date, holiday_name, count(*) AS merged_from, list(sk) AS members,
        first(holiday_type ORDER BY sk) AS holiday_type, first(country ORDER BY sk) AS country,
        coalesce(first(item_version ORDER BY sk), 0) + 1 AS item_version, first(data_source ORDER BY sk) AS data_source,
        list_sort(list_distinct(flatten(list(coalesce(regions, []))))) AS covered
    FROM holiday_store
    WHERE pk IN ('COUNTRY#AU#2025', 'COUNTRY#AU#2026', 'COUNTRY#AU#2027')
        AND holiday_date IS NOT NULL AND holiday_name IS NOT NULL
    GROUP BY calendar_id, pk, holiday_date, holiday_name HAVING count(*) > 1
), rekeyed AS (
    SELECT *,
        if(list_contains(covered, 'ALL')
            OR len(list_intersect(covered, ['NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT'])) >= 6,
            ['ALL'], covered) AS regions,
        concat('HOLIDAY#', holiday_date, '#', replace(holiday_name, ' ', '_'), '#', list_aggregate(regions, 'string_agg', '_')) AS sk
    FROM groups
), merged AS (
    FROM rekeyed g
    WHERE (SELECT count(*) FROM rekeyed o WHERE o.calendar_id = g.calendar_id AND o.pk = g.pk AND o.sk = g.sk) = 1
        AND (list_contains(members, sk)
            OR NOT EXISTS (FROM holiday_store s WHERE s.calendar_id = g.calendar_id AND s.pk = g.pk AND s.sk = g.sk))
)
SELECT calendar_id, pk, sk, holiday_date, holiday_name, holiday_type, country, regions, item_version, data_source,
    merged_from
FROM merged
UNION ALL
SELECT calendar_id, pk, sk, holiday_date, holiday_name, holiday_type, country, regions, item_version, data_source, 1
FROM holiday_store ANTI JOIN merged USING (calendar_id, pk, holiday_date, holiday_name)
