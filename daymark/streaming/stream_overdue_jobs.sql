WITH runs AS (
    SELECT calendar_id, run_type, timezone('UTC', start_time) AS began, max(began) OVER () AS clock,
        max(began) FILTER (run_status = 'completed') OVER (PARTITION BY calendar_id, run_type) AS last_success
    FROM etl_runs
)
SELECT calendar_id, run_type, last_success, count(*) FILTER (last_success IS NULL OR began > last_success) AS runs_since,
    coalesce(last_success, min(began)) + INTERVAL 720 HOUR AS due_at, clock > due_at AS overdue
FROM runs GROUP BY calendar_id, run_type, last_success, clock
