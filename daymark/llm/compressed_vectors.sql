-- Product quantisation by exhaustive search, for vectors of one length that divides into 16 parts.
WITH usable AS MATERIALIZED (
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), parts AS MATERIALIZED (
    SELECT vec_id, label, part, scaled[part * width + 1 : (part + 1) * width] AS point
    FROM (
        SELECT vec_id, label, len(embedding) // 16 AS width, unnest(range(16)) AS part,
            list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS scaled
        FROM usable
    )
), seeds AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM parts QUALIFY entry < 64
), refined AS MATERIALIZED (
    WITH book AS (FROM seeds) {{refined_codebooks}}
), trained AS MATERIALIZED (
    WITH book AS (FROM refined) {{refined_codebooks}}
), codes AS (
    WITH book AS (FROM trained)
    SELECT vec_id, label, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({{nearest_entries}}) GROUP BY vec_id, label
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM trained) AS codebooks_sha256
FROM codes
