WITH s AS (
    SELECT customer_id, sum(quantity) AS sq, sum(line_revenue) AS sr, count(DISTINCT invoice) AS so
    FROM sales GROUP BY customer_id
),
r AS (
    SELECT customer_id, sum(abs(CAST(quantity AS BIGINT))) AS rq, abs(sum(line_revenue)) AS rv,
           count(DISTINCT invoice) AS ro
    FROM returns WHERE customer_id IS NOT NULL GROUP BY customer_id
),
j AS (
    SELECT coalesce(s.customer_id, r.customer_id) AS customer_id,
           CAST(coalesce(s.sq, 0) AS BIGINT) AS sales_quantity,
           coalesce(s.sr, 0) AS sales_revenue,
           coalesce(s.so, 0) AS sales_orders,
           CASE WHEN r.customer_id IS NULL THEN 0 ELSE r.rq END AS returned_quantity,
           CASE WHEN r.customer_id IS NULL THEN 0 ELSE r.rv END AS returned_value,
           coalesce(r.ro, 0) AS return_orders
    FROM s FULL OUTER JOIN r ON s.customer_id = r.customer_id
)
SELECT customer_id, sales_quantity, CAST(sales_revenue AS DOUBLE) AS sales_revenue, sales_orders,
       CAST(returned_quantity AS BIGINT) AS returned_quantity, CAST(returned_value AS DOUBLE) AS returned_value,
       return_orders,
       CAST((20000 * CAST(returned_quantity AS HUGEINT) + CAST(sales_quantity + returned_quantity AS HUGEINT)) // NULLIF(2 * CAST(sales_quantity + returned_quantity AS HUGEINT), 0) AS DOUBLE) / 100 AS return_share_pct
FROM j
