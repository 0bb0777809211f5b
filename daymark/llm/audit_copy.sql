-- Every document climbs its source's tree and then the tree of the subroots, one level at a time.
WITH leaves AS MATERIALIZED (
    SELECT doc_id, coalesce('+' || source, '') AS tree, digests[1] AS node, digests[2] AS folded
    FROM (
        SELECT doc_id, source, list_transform(
            [text, received_text],
            lambda body: sha256(array_to_string(list_transform(
                [doc_id::VARCHAR, source, lang, n_chars::VARCHAR, body],
                lambda field: coalesce(strlen(field) || ':' || field, '-')
            ), ''))
        ) AS digests
        FROM received
    )
), subroots AS MATERIALIZED (
    WITH lowest AS (
        SELECT *, row_number() OVER (PARTITION BY tree ORDER BY doc_id) - 1 AS place,
            count(*) OVER (PARTITION BY tree) AS n_nodes, '' AS siblings
        FROM leaves
    )
    FROM ({{climbed_trees}})
), roots AS (
    WITH lowest AS (
        SELECT doc_id, '' AS tree, dense_rank() OVER (ORDER BY subroots.tree) - 1 AS place,
            count(DISTINCT subroots.tree) OVER () AS n_nodes, node, folded, siblings
        FROM subroots
    )
    FROM ({{climbed_trees}})
)
SELECT doc_id, leaves.node AS leaf, subroots.node AS subroot, roots.node AS root, sha256(roots.siblings) AS proof_sha256,
    roots.folded AS folded_root, roots.folded = roots.node AS verified
FROM leaves JOIN subroots USING (doc_id) JOIN roots USING (doc_id)
