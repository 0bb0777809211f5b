-- One parsed row per holiday: a state's before the national one, then the one read last.
SELECT *, count(*) OVER holiday AS rivals
FROM (SELECT *, 0 AS of_state FROM ({{national_csv_parse}}) UNION ALL SELECT *, 1 FROM ({{state_csv_parse}}))
WINDOW holiday AS (PARTITION BY calendar_id, holiday_date, replace(lower(holiday_name), ' ', '_'))
QUALIFY row_number() OVER (holiday ORDER BY of_state DESC, file_id DESC, record_no DESC) = 1
