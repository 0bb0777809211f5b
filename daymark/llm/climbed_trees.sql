-- Each document of `lowest` taken from its node to the top of its tree, folding a digest and gathering siblings.
WITH RECURSIVE climbing AS (
    SELECT doc_id, tree, place, n_nodes, node, folded, siblings FROM lowest
    UNION ALL
    SELECT doc_id, tree, run, (n_nodes + 15) // 16, sha256(nodes), sha256(on_left || folded || on_right),
        siblings || on_left || on_right
    FROM (
        SELECT *, left(nodes, 64 * (place % 16)) AS on_left, substr(nodes, 64 * (place % 16 + 1) + 1) AS on_right
        FROM (SELECT *, place // 16 AS run FROM climbing WHERE n_nodes > 1) JOIN (
            SELECT tree, place // 16 AS run, string_agg(node, '' ORDER BY place) AS nodes
            FROM (SELECT DISTINCT tree, place, node FROM climbing) GROUP BY tree, run
        ) USING (tree, run)
    )
)
FROM climbing WHERE n_nodes = 1
