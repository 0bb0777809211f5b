WITH names AS (
    SELECT calendar_id, country, holiday_name, count(*) AS uses,
        regexp_replace(lower(holiday_name), '[^\p{L}\p{Nd}]', '', 'g') AS form
    FROM (
        SELECT calendar_id, country, holiday_name FROM holiday_store
        UNION ALL SELECT DISTINCT ON (record_id) calendar_id, country, holiday_name FROM holiday_feed
    ) GROUP BY calendar_id, country, holiday_name
), pieced AS (
    SELECT *, list_distinct([substr(form, place, 3) FOR place IN range(1, greatest(length(form) - 1, 2))]) AS pieces
    FROM names WHERE form <> ''
)
SELECT calendar_id, country, a.holiday_name AS alias_name, p.holiday_name AS preferred_name,
    len(list_intersect(a.pieces, p.pieces)) / len(list_distinct(a.pieces || p.pieces)) AS similarity,
    a.uses AS alias_uses, p.uses AS preferred_uses
FROM pieced a JOIN pieced p USING (calendar_id, country)
WHERE (-p.uses, p.holiday_name) < (-a.uses, a.holiday_name) AND similarity >= 0.5
