SELECT calendar_id, holiday_date, holiday_name, item_count, array_to_string(covered, ',') AS regions_covered
FROM (
    SELECT calendar_id, holiday_date, holiday_name, count(*) AS item_count,
        list_sort(list_distinct(flatten(list(coalesce(regions, []))))) AS covered
    FROM ({{national_items}}) GROUP BY calendar_id, holiday_date, holiday_name
)
WHERE item_count > 1 AND len(covered) >= 6 AND NOT list_contains(covered, 'ALL')
