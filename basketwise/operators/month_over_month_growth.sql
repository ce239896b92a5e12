WITH 
monthly AS (
    SELECT invoice_month,
           coalesce(sum(CASE WHEN is_valid_sales_row = 1 THEN line_revenue END), 0) AS sales_revenue,
           count(DISTINCT CASE WHEN is_valid_sales_row = 1 THEN invoice END) AS sales_orders,
           abs(coalesce(sum(CASE WHEN quantity < 0 OR is_cancelled_invoice = 1 THEN line_revenue END), 0)) AS returned_value,
           count(DISTINCT CASE WHEN quantity < 0 OR is_cancelled_invoice = 1 THEN invoice END) AS return_orders
    FROM clean GROUP BY invoice_month
)
SELECT m.invoice_month, CAST(m.sales_revenue AS DOUBLE) AS sales_revenue,
       CAST(p.sales_revenue AS DOUBLE) AS previous_month_revenue,
       CAST(sign(CAST((m.sales_revenue - p.sales_revenue) * 10000 AS HUGEINT)) * ((20000 * abs(CAST((m.sales_revenue - p.sales_revenue) * 10000 AS HUGEINT)) + CAST((p.sales_revenue) * 10000 AS HUGEINT)) // NULLIF(2 * CAST((p.sales_revenue) * 10000 AS HUGEINT), 0)) AS DOUBLE) / 100 AS revenue_growth_pct
FROM monthly m
LEFT JOIN monthly p ON p.invoice_month = CAST(m.invoice_month - INTERVAL 1 MONTH AS DATE)
WHERE m.invoice_month IS NOT NULL
