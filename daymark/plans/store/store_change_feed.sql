WITH old_images AS (
    SELECT calendar_id, pk, sk, holiday_name AS old_name,
        if(regions IS NULL, NULL, coalesce(list_aggregate(regions, 'string_agg', ','), '')) AS old_regions,
        data_source AS old_source, timezone('UTC', last_updated) AS old_updated
    FROM holiday_store
), new_images AS (
    SELECT calendar_id, pk, sk, holiday_name AS new_name, regions AS new_regions, data_source AS new_source,
        last_updated AS new_updated
    FROM ({{store_cleanup}})
)
SELECT calendar_id, pk, sk, CASE WHEN o.sk IS NULL THEN 'insert' WHEN n.sk IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old_name, old_regions, old_source, old_updated, new_name, new_regions, new_source, new_updated
FROM old_images o FULL JOIN new_images n USING (calendar_id, pk, sk)
WHERE change_type <> 'update'
    OR (old_name, old_regions, old_source, old_updated) IS DISTINCT FROM (new_name, new_regions, new_source, new_updated)
