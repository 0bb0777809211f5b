WITH runs AS (
    SELECT calendar_id, run_type, run_status, timezone('UTC', start_time) AS began
    FROM etl_runs WHERE began <= TIMESTAMP '2025-07-01'
), marks AS (
    SELECT calendar_id, run_type, min(began) AS mark FROM runs GROUP BY ALL
    UNION SELECT calendar_id, run_type, began FROM runs WHERE run_status = 'completed'
    UNION SELECT calendar_id, run_type, TIMESTAMP '2025-07-01' FROM runs
), gaps AS (
    SELECT calendar_id, run_type, mark AS gap_start,
        lead(mark) OVER (PARTITION BY calendar_id, run_type ORDER BY mark) AS gap_end,
        mark + INTERVAL 720 HOUR AS overdue_at
    FROM marks QUALIFY gap_end > overdue_at
)
SELECT *,
    (SELECT count(*) FROM runs r WHERE r.calendar_id = g.calendar_id AND r.run_type = g.run_type
        AND began > gap_start AND began < gap_end) AS attempts,
    gap_end = TIMESTAMP '2025-07-01' AS ongoing
FROM gaps g
