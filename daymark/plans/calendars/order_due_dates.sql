WITH dated AS (SELECT o_orderkey, o_orderdate::DATE AS order_date FROM orders),
years AS (SELECT DISTINCT year(order_date) + unnest([0, 1]) AS y FROM dated WHERE order_date IS NOT NULL),
walks AS (
    SELECT *, count(*) FILTER (is_business) OVER walk AS steps, count(*) FILTER (is_weekend) OVER walk AS weekend
    FROM (SELECT order_date, order_date + unnest(range(1, 30))::INT AS d FROM (SELECT DISTINCT order_date FROM dated))
    JOIN ({{statutory_days}}) USING (d)
    WINDOW walk AS (PARTITION BY order_date ORDER BY d)
    QUALIFY is_business AND steps = 10
)
SELECT o_orderkey, order_date, d AS due_date, weekend::INT AS weekend_days,
    (d - order_date - 10 - weekend)::INT AS holiday_days
FROM dated LEFT JOIN walks USING (order_date)
