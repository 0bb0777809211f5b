WITH holidays AS (
    SELECT calendar_id, country, year(holiday_date)::INT AS check_year, holiday_name, min(holiday_date) AS day,
        coalesce(array_to_string(list_sort(list_distinct(flatten(list(coalesce(regions, ['ALL']))))), ','), '') AS regions
    FROM holiday_store WHERE country IS NOT NULL AND holiday_date IS NOT NULL AND holiday_name IS NOT NULL GROUP BY ALL
), earlier AS (SELECT * REPLACE (check_year + 1 AS check_year) FROM holidays),
years AS (SELECT calendar_id, country, check_year FROM holidays INTERSECT SELECT calendar_id, country, check_year FROM earlier)
FROM (
    SELECT calendar_id, country, check_year, holiday_name,
        CASE WHEN e.day IS NULL THEN 'added' WHEN h.day IS NULL THEN 'dropped' ELSE 'kept' END AS finding,
        h.day AS holiday_date, e.day AS previous_date, h.regions, e.regions AS previous_regions,
        strftime(h.day, '%m-%d') <> strftime(e.day, '%m-%d') AS date_moved, h.regions <> e.regions AS regions_changed
    FROM holidays h FULL JOIN earlier e USING (calendar_id, country, check_year, holiday_name)
) SEMI JOIN years USING (calendar_id, country, check_year)
