SELECT run_type, run_status, timezone('UTC', start_time)::DATE AS run_day, count(*) AS runs,
    count(DISTINCT calendar_id) AS calendars,
    coalesce(sum(counters.extracted), 0)::BIGINT AS extracted,
    coalesce(sum(counters.new_records), 0)::BIGINT AS new_records,
    coalesce(sum(counters.updated_records), 0)::BIGINT AS updated_records,
    coalesce(sum(counters.duplicates_prevented), 0)::BIGINT AS duplicates_prevented,
    coalesce(sum(counters.errors), 0)::BIGINT AS errors,
    avg((epoch_us(end_time) - epoch_us(start_time)) / 1000000) FILTER (end_time >= start_time) AS avg_seconds,
    last(run_id ORDER BY start_time, run_id) AS latest_run_id
FROM etl_runs GROUP BY 1, 2, 3
