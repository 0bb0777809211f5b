-- Late records are settled against the log, so the order of arrival plays no part.
SELECT DISTINCT calendar_id, country, holiday_date, holiday_name,
    CASE WHEN len(listed) > 0 THEN array_to_string(list_sort(list_distinct(listed)), ',') ELSE 'ALL' END AS regions,
    date_trunc('week', timezone('UTC', published_at))::DATE AS published_week
FROM ({{usable_feed_records}})
