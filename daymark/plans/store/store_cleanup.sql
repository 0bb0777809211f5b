SELECT calendar_id, pk, sk, holiday_date, holiday_name,
    if(regions IS NULL, NULL, coalesce(list_aggregate(regions, 'string_agg', ','), '')) AS regions,
    list_aggregate(original_regions, 'string_agg', ',') AS original_regions, data_source, last_updated
FROM ({{cleaned_items}})
