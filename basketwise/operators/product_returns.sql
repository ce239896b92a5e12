WITH 
ps AS (
    SELECT stock_code, max(description) AS product_description, CAST(sum(quantity) AS BIGINT) AS sales_quantity,
           sum(line_revenue) AS sales_revenue, count(DISTINCT invoice) AS sales_orders
    FROM sales WHERE stock_code IS NOT NULL GROUP BY stock_code
),
pr AS (
    SELECT stock_code, CAST(sum(abs(CAST(quantity AS BIGINT))) AS BIGINT) AS returned_quantity,
           abs(sum(line_revenue)) AS returned_value, count(DISTINCT invoice) AS return_orders
    FROM returns WHERE stock_code IS NOT NULL GROUP BY stock_code
),
share AS (
    SELECT ps.*, coalesce(pr.returned_quantity, 0) AS returned_quantity,
           coalesce(pr.returned_value, 0) AS returned_value, coalesce(pr.return_orders, 0) AS return_orders,
           CAST((20000 * CAST(coalesce(pr.returned_quantity, 0) AS HUGEINT) + CAST(ps.sales_quantity + coalesce(pr.returned_quantity, 0) AS HUGEINT)) // NULLIF(2 * CAST(ps.sales_quantity + coalesce(pr.returned_quantity, 0) AS HUGEINT), 0) AS DOUBLE) / 100 AS return_share_pct
    FROM ps LEFT JOIN pr ON ps.stock_code = pr.stock_code
),
ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY sales_revenue DESC, stock_code) AS revenue_rank,
           sum(sales_revenue) OVER () AS total_revenue_all_products,
           sum(sales_revenue) OVER (ORDER BY sales_revenue DESC, stock_code
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
    FROM share WHERE sales_revenue > 0
)
SELECT stock_code, returned_quantity, CAST(returned_value AS DOUBLE) AS returned_value, return_orders FROM pr
