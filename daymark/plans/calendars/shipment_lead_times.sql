WITH lines AS (
    SELECT o_orderkey, l_orderkey, o_orderdate::DATE AS ordered, l_shipdate::DATE AS shipped
    FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
), years AS (SELECT unnest(generate_series(year(min(ordered)), year(max(shipped)))) AS y FROM lines),
days AS (SELECT *, count(*) FILTER (is_business) OVER (ORDER BY d) AS through FROM ({{statutory_days}})),
timed AS (
    SELECT lines.*, CASE WHEN shipped >= ordered THEN s.through - o.through + o.is_business::INT END AS lead_time
    FROM lines LEFT JOIN days o ON o.d = ordered LEFT JOIN days s ON s.d = shipped
)
SELECT o_orderkey, count(l_orderkey) AS line_count, count(l_orderkey) - count(lead_time) AS invalid_lines,
    min(lead_time)::INT AS min_business_days, max(lead_time)::INT AS max_business_days
FROM timed GROUP BY o_orderkey
