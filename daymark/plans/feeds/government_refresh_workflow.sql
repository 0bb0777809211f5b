WITH sources AS (
    SELECT calendar_id, count(*) FILTER (http_status = 200 AND body IS NOT NULL) AS sources_ok,
        count(*) - sources_ok AS sources_failed
    FROM source_files WHERE file_kind IN ('national_csv', 'state_csv') GROUP BY calendar_id
), fetched AS (
    SELECT calendar_id, sum(rivals)::BIGINT AS parsed, count(*) AS winners FROM ({{government_winners}}) GROUP BY ALL
), written AS ({{government_feed_load}}),
coverage AS (
    SELECT calendar_id, count(*) AS items,
        array_to_string(list_sort(list(DISTINCT holiday_year)), ',') AS years,
        array_to_string(list_sort(list(DISTINCT region_code)), ',') AS regions
    FROM written GROUP BY calendar_id
), afterwards AS (
    SELECT calendar_id, holiday_date, holiday_name, country, holiday_type
    FROM holiday_store ANTI JOIN written USING (calendar_id, pk, sk)
    UNION ALL SELECT calendar_id, holiday_date, holiday_name, 'AU', 'public' FROM written
), scores AS (WITH holiday_store AS (FROM afterwards) FROM ({{store_quality_gate}}))
SELECT calendar_id, sources_ok, sources_failed, coalesce(parsed, 0) AS total_fetched,
    coalesce(winners, 0) AS total_unique, coalesce(items, 0) AS loaded,
    coalesce(years, '') AS years_covered, coalesce(regions, '') AS regions_covered,
    coalesce(scores.quality_score, 0) AS quality_score, coalesce(scores.quality_score >= 95, false) AS accepted
FROM sources
LEFT JOIN fetched USING (calendar_id) LEFT JOIN coverage USING (calendar_id) LEFT JOIN scores USING (calendar_id)
