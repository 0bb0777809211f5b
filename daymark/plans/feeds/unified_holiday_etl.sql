SELECT calendar_id, holiday_date, holiday_name, pk, sk, outcome, item_version, previous_etl_run_id
FROM ({{unified_merge_plan}})
