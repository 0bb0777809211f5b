-- Each of the `parts` with the nearest entry of its `book`, found by comparing it with all of them.
SELECT vec_id, label, part, point, entry,
    list_sum(list_transform(list_zip(point, centre), lambda pair: (pair[1] - pair[2]) * (pair[1] - pair[2]))) AS distance
FROM parts JOIN book USING (part)
QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
