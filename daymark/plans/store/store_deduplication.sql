SELECT calendar_id, pk, sk, holiday_date, holiday_name, holiday_type,
    if(regions IS NULL, NULL, coalesce(list_aggregate(regions, 'string_agg', ','), '')) AS regions,
    item_version, merged_from
FROM ({{deduplicated_items}})
