-- The `book` with each entry moved to the mean, rounded down, of its nearest `parts`. Unused entries stay.
SELECT part, entry, coalesce(mean, centre) AS centre
FROM book LEFT JOIN (
    SELECT part, entry, list(component ORDER BY place) AS mean
    FROM (
        SELECT part, entry, place, floor(sum(own) / count(*))::BIGINT AS component
        FROM (
            SELECT part, entry, unnest(point) AS own, generate_subscripts(point, 1) AS place FROM ({{nearest_entries}})
        )
        GROUP BY part, entry, place
    )
    GROUP BY part, entry
) USING (part, entry)
