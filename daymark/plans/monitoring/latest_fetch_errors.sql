SELECT (row_number() OVER (ORDER BY log_lines.ts DESC, log_id DESC))::INT AS recent_rank, log_id,
    timezone('UTC', ts) AS ts, message
FROM log_lines WHERE service = 'fetcher' AND contains(message, 'ERROR')
QUALIFY recent_rank <= 20
